SELECT *, (amount_due - paid + refunded)::DECIMAL(28, 2) AS balance,
       ['overpaid', 'settled', 'owed'][sign(balance) + 2] AS settlement
FROM (
    SELECT booking_id, hotel_id,
           if(booking_status = 'Confirmed', total_amount, 0)::DECIMAL(18, 2) AS amount_due,
           coalesce(sum(paid_amount) FILTER (payment_status = 'Paid'), 0)::DECIMAL(28, 2) AS paid,
           coalesce(sum(paid_amount) FILTER (payment_status = 'Refunded'), 0)::DECIMAL(28, 2) AS refunded,
           count(*) FILTER (payment_status = 'Failed') AS failed_attempts
    FROM silver_bookings LEFT JOIN silver_payments USING (booking_id)
    GROUP BY ALL
)
