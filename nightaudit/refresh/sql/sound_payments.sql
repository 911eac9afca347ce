-- The winning version of each payment if its own values are valid, whatever its booking.
SELECT * EXCLUDE (raw)
FROM (
    SELECT DISTINCT ON (payment_id) *
    FROM normalised_payments
    ORDER BY payment_id, payment_date DESC, booking_id, payment_status, paid_amount
)
WHERE payment_id <> '' AND paid_amount >= 0 AND payment_status IN ('Paid', 'Failed', 'Refunded')
