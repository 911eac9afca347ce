SELECT * EXCLUDE (hotel_id) FROM dashboard_by_hotel WHERE hotel_id IS NULL ORDER BY month
