-- Every raw payment row with cleaned values, and the raw row itself.
SELECT trim(payment_id, ' ') AS payment_id,
       trim(booking_id, ' ') AS booking_id,
       upper(trim(payment_status, ' ')[:1]) || lower(trim(payment_status, ' ')[2:]) AS payment_status,
       paid_amount,
       payment_date,
       sent AS raw
FROM payments_raw sent
