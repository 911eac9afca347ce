SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_deliveries,
       max(epoch_us(received_at) - epoch_us(sent_at)) AS max_delay_micros
FROM booking_feed
WHERE sent_at IS NOT NULL
GROUP BY hour_start
