SELECT * EXCLUDE (scope) FROM revenue_by_scope WHERE scope = 'both' AND hotel_id IS NOT NULL
