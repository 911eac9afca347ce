WITH distinct_rows AS (
    SELECT * EXCLUDE (raw), count(*) AS copies FROM judged_booking_rows WHERE scope = 'table' GROUP BY ALL
)
SELECT booking_id, sum(copies)::BIGINT AS raw_rows, count(*) AS versions,
       count(*) FILTER (version.booking_date IS NOT DISTINCT FROM winner.booking_date) AS tied_versions,
       winner.valid AS kept,
       NOT winner.valid AND bool_or(version.valid) AS valid_version_lost
FROM distinct_rows version JOIN winning_bookings winner USING (scope, booking_id)
GROUP BY booking_id, winner.valid
HAVING raw_rows >= 2
