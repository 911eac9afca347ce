-- How many rows of each raw table one run quarantines.
SELECT source_table, target_table, reason, count(*) AS row_count
FROM (
    SELECT source_table, target_table, reason FROM rejects_hotels
    UNION ALL SELECT source_table, target_table, reason FROM rejects_room_types
    UNION ALL SELECT source_table, target_table, reason FROM rejects_bookings
    UNION ALL SELECT source_table, target_table, reason FROM rejects_payments
    UNION ALL SELECT source_table, target_table, reason FROM rejects_room_inventory
)
GROUP BY ALL
