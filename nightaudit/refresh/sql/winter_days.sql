SELECT unnest(generate_series(DATE '2025-10-01', DATE '2026-01-31', INTERVAL 1 DAY))::DATE AS day
