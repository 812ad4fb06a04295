-- The true counts that approx_distinct_fleet estimates.
WITH motor_vehicle_raw AS (
    FROM main.motor_vehicle_raw UNION ALL BY NAME FROM motor_vehicle_changes WHERE change_type <> 'DELETE'
)
SELECT name, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT upper(nullif(trim(make, ' '), '') || chr(1) || nullif(trim(model, ' '), ''))) AS models
FROM ${parsed_vehicles}, unnest([district_name, 'all']) AS names(name)
WHERE name IS NOT NULL
GROUP BY name
