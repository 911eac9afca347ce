SELECT * EXCLUDE (hotel_id) FROM occupancy_by_hotel WHERE hotel_id IS NULL
