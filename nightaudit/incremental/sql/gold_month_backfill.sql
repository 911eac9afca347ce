SELECT * EXCLUDE (scope, hotel_id)
FROM revenue_by_scope
WHERE hotel_id IS NULL AND scope = if(month IN (DATE '2025-10-01', DATE '2025-11-01'), 'both', 'table')
