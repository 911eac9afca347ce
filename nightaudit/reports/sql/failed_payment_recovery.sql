SELECT DISTINCT ON (failure.payment_id)
       failure.payment_id, failure.booking_id, failure.payment_date AS failed_date,
       success.payment_id AS recovery_payment_id,
       (success.payment_date - failure.payment_date)::INTEGER AS days_to_recovery
FROM silver_payments failure
LEFT JOIN silver_payments success
       ON success.booking_id = failure.booking_id
      AND success.payment_status = 'Paid'
      AND success.payment_date >= failure.payment_date
WHERE failure.payment_status = 'Failed'
ORDER BY failure.payment_id, success.payment_date, success.payment_id
