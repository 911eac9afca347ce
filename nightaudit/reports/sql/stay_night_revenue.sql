SELECT hotel_id, stay_date, rooms_sold, (cents::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS room_revenue,
       (((2 * cents + rooms_sold) // (2 * rooms_sold))::BIGINT * 0.01)::DECIMAL(18, 2) AS nightly_rate
FROM (
    SELECT hotel_id, checkin_date + night::INTEGER AS stay_date, count(*) AS rooms_sold,
           sum(total // nights + if(night = nights - 1, total % nights, 0)) AS cents
    FROM (
        SELECT *, (total_amount::DECIMAL(28, 2) * 100)::BIGINT AS total, unnest(range(nights)) AS night
        FROM confirmed_stays
    )
    GROUP BY ALL
)
