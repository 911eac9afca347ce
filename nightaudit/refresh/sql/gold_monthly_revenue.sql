SELECT * EXCLUDE (scope, hotel_id) FROM revenue_by_scope WHERE scope = 'table' AND hotel_id IS NULL
