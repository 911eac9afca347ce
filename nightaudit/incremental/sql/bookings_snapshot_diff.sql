SELECT booking_id,
       CASE WHEN was.body IS NULL THEN 'inserted' WHEN now.body IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_type,
       if(change_type = 'updated',
          array_to_string(list_filter(json_keys(was.body),
                                      lambda name: (was.body ->> name) IS DISTINCT FROM (now.body ->> name)), ','),
          NULL) AS changed_columns,
       (if(now.booking_status = 'Confirmed', now.total_amount, 0)
        - if(was.booking_status = 'Confirmed', was.total_amount, 0))::DECIMAL(28, 2) AS revenue_change
FROM (SELECT *, to_json(stay) AS body FROM silver_bookings stay) was
FULL JOIN (SELECT *, to_json(stay) AS body FROM bookings_upsert stay) now USING (booking_id)
WHERE was.body IS DISTINCT FROM now.body
