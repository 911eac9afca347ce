SELECT * EXCLUDE (scope, valid) FROM winning_bookings WHERE scope = 'both' AND valid
