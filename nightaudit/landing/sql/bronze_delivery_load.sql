WITH expected AS (
    SELECT delivery_id,
           unnest(['hotels_raw', 'room_types_raw', 'bookings_raw', 'payments_raw', 'room_inventory_raw']) AS dataset,
           unnest([1, 2, 3, 4, 5]) AS load_order
    FROM (SELECT DISTINCT delivery_id FROM csv_files)
), latest AS (
    SELECT DISTINCT ON (delivery_id, dataset) delivery_id, dataset, file_id, verdict, record_count
    FROM csv_files JOIN csv_file_validation USING (file_id, dataset)
    ORDER BY delivery_id, dataset, arrived_at DESC, file_id DESC
), stops AS (
    SELECT *, min(load_order) FILTER (verdict IS DISTINCT FROM 'ok') OVER (PARTITION BY delivery_id) AS stop
    FROM expected LEFT JOIN latest USING (delivery_id, dataset)
)
SELECT delivery_id, dataset, load_order, file_id,
       CASE
           WHEN load_order > stop THEN 'skipped'
           WHEN file_id IS NULL THEN 'missing'
           WHEN verdict = 'ok' THEN 'success'
           ELSE 'failed'
       END AS status,
       if(status = 'success', record_count, NULL) AS row_count
FROM stops
