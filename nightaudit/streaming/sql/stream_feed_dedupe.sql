SELECT DISTINCT * EXCLUDE (received_at) FROM booking_feed
