SELECT booking_id, hotel_id, amount_due, (paid - refunded)::DECIMAL(28, 2) AS net_paid, repeated_charges,
       if(settlement = 'owed', net_paid - paid_once, least(paid - paid_once, -balance))::DECIMAL(28, 2) AS refund_due
FROM booking_payment_balance
JOIN (
    SELECT booking_id, count(*) - count(DISTINCT paid_amount) AS repeated_charges,
           sum(DISTINCT paid_amount) AS paid_once
    FROM silver_payments
    WHERE payment_status = 'Paid'
    GROUP BY booking_id
) USING (booking_id)
WHERE refund_due > 0
