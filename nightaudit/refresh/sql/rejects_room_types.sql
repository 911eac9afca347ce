SELECT 'silver' AS layer, 'bronze.room_types_raw' AS source_table, 'silver.room_types' AS target_table,
       'INVALID_ROOMTYPE_OR_FK' AS reason, *
FROM room_types_raw
WHERE list_contains([
    (trim(hotel_id, ' ') IN (SELECT hotel_id FROM silver_hotels)) IS TRUE,
    coalesce(trim(room_type_id, ' '), '') <> '',
    lower(trim(room_type, ' ')) IN (SELECT lower(room_type) FROM allowed_room_types),
    base_rate BETWEEN 1000 AND 50000
], false)
