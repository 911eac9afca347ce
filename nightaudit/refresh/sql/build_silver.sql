WITH sizes (place, table_name, row_count) AS (
    VALUES (1, 'hotels', (SELECT count(*) FROM silver_hotels)),
           (2, 'room_types', (SELECT count(*) FROM silver_room_types)),
           (3, 'bookings', (SELECT count(*) FROM silver_bookings)),
           (4, 'payments', (SELECT count(*) FROM silver_payments)),
           (5, 'room_inventory', (SELECT count(*) FROM silver_room_inventory)),
           (6, 'rejected_rows_this_run', (SELECT coalesce(sum(row_count), 0)::BIGINT FROM reject_counts))
)
SELECT table_name, row_count,
       (SELECT string_agg(table_name || '=' || row_count, '; ' ORDER BY place) FROM sizes) AS message
FROM sizes
