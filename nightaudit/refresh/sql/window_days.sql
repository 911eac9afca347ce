-- Every day of the default reporting window.
SELECT unnest(generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
