WITH counts AS (
    SELECT tla_name, ev_type, upper(trim(vehicle_make, ' ')) AS make, upper(trim(vehicle_model, ' ')) AS model,
           count(*) AS vehicle_count
    FROM plug_in_vehicles
    WHERE tla_name IS NOT NULL AND make <> '' AND model <> ''
    GROUP BY ALL
)
SELECT tla_name, ev_type, row_number() OVER (fleet ORDER BY vehicle_count DESC, make, model) AS model_rank,
       make AS vehicle_make, model AS vehicle_model, vehicle_count,
       vehicle_count / sum(vehicle_count) OVER fleet AS fleet_share
FROM counts
WINDOW fleet AS (PARTITION BY tla_name, ev_type)
QUALIFY model_rank <= 5
