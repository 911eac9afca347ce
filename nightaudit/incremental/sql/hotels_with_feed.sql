SELECT * FROM hotels_raw
UNION ALL
SELECT * EXCLUDE (message_id, received_at) FROM hotel_feed
