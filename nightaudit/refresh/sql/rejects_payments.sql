SELECT 'silver' AS layer, 'bronze.payments_raw' AS source_table, 'silver.payments' AS target_table,
       'INVALID_PAYMENT_OR_FK' AS reason, *
FROM payments_raw
WHERE list_contains([
    (trim(booking_id, ' ') IN (SELECT booking_id FROM silver_bookings)) IS TRUE,
    coalesce(trim(payment_id, ' '), '') <> '',
    lower(trim(payment_status, ' ')) IN ('paid', 'failed', 'refunded'),
    paid_amount >= 0
], false)
