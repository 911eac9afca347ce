WITH debts AS (
    SELECT hotel_id, DATE '2025-12-31' - checkout_date AS age,
           total_amount - coalesce((
               SELECT sum(CASE payment_status WHEN 'Paid' THEN paid_amount WHEN 'Refunded' THEN -paid_amount END)
               FROM silver_payments payment
               WHERE payment.booking_id = stay.booking_id AND (payment_date > DATE '2025-12-31') IS NOT TRUE
           ), 0) AS owed
    FROM confirmed_stays stay
)
SELECT hotel_id,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS open_bookings,
       sum(owed)::DECIMAL(28, 2) AS amount_owed
FROM debts
WHERE age >= 0 AND owed > 0
GROUP BY ALL
