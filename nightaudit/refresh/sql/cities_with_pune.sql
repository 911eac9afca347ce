SELECT city FROM allowed_cities UNION ALL SELECT 'Pune'
