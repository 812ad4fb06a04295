SELECT model_name, column_name, value AS offending_value, row_count
FROM checked_values
JOIN allowed_lists USING (model_name, column_name)
WHERE NOT list_contains(allowed, value)
