-- The default list of room types.
SELECT unnest(['Standard', 'Deluxe', 'Suite', 'Family']) AS room_type
