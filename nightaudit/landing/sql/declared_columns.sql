-- The columns of the five raw tables, in order.
SELECT dataset, column_name AS name, column_type AS kind, row_number() OVER () AS place
FROM (
    SELECT 'hotels_raw' AS dataset, * FROM (DESCRIBE hotels_raw)
    UNION ALL SELECT 'room_types_raw', * FROM (DESCRIBE room_types_raw)
    UNION ALL SELECT 'bookings_raw', * FROM (DESCRIBE bookings_raw)
    UNION ALL SELECT 'payments_raw', * FROM (DESCRIBE payments_raw)
    UNION ALL SELECT 'room_inventory_raw', * FROM (DESCRIBE room_inventory_raw)
)
