SELECT * EXCLUDE (total_rooms) FROM silver_hotels JOIN dashboard_by_hotel USING (hotel_id)
