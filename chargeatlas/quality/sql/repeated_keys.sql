SELECT model_name, column_name, value AS repeated_value, row_count
FROM key_values
WHERE value IS NOT NULL AND row_count > 1
