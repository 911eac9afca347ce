SELECT 'silver' AS layer, 'bronze.room_inventory_raw' AS source_table, 'silver.room_inventory' AS target_table,
       'INVALID_INVENTORY_OR_FK' AS reason, *
FROM room_inventory_raw
WHERE list_contains([
    (trim(hotel_id, ' ') IN (SELECT hotel_id FROM silver_hotels)) IS TRUE,
    date IN (SELECT day FROM window_days),
    available_rooms >= 1,
    occupied_rooms >= 0,
    occupied_rooms <= available_rooms
], false)
