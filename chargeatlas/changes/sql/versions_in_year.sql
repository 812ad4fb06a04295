SELECT *, epoch(least(valid_to, TIMESTAMP '2025-01-01') - greatest(valid_from, TIMESTAMP '2024-01-01')) AS seconds
FROM station_history
WHERE seconds > 0
