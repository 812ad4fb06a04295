WITH counted AS (
    SELECT model_name, column_name, 'not_null' AS check_name, failures FROM missing_values
    UNION ALL
    SELECT model_name, column_name, 'unique', count(value) FILTER (row_count > 1) FROM key_values GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'accepted_values', count(offending_value)
    FROM allowed_lists LEFT JOIN unaccepted_values USING (model_name, column_name)
    WHERE is_declared
    GROUP BY ALL
    UNION ALL
    SELECT 'int_charging_stations_tla', 'tla_code', 'relationships', ifnull(sum(row_count), 0)::BIGINT
    FROM orphan_values
    WHERE column_name = 'tla_code'
)
SELECT *, failures = 0 AS passed
FROM counted
