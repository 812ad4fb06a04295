SELECT tla_name_key AS tla_name
FROM parsed_boundaries
WHERE tla_name_key IS NOT NULL
GROUP BY tla_name_key
