-- The default list of cities.
SELECT unnest(['Hyderabad', 'Bengaluru', 'Delhi', 'Mumbai', 'Chennai']) AS city
