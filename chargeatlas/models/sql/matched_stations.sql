SELECT *
FROM station_regions
WHERE tla_code IS NOT NULL
