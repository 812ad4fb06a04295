WITH numbered AS (
    SELECT row_number() OVER (ORDER BY tla_name, first_registration_month_date, vehicle_id, ev_type) - 1 AS ordinal,
           tla_name, first_registration_month_date, vehicle_id, ev_type
    FROM plug_in_vehicles
)
SELECT ordinal, ordinal - min(ordinal) OVER (PARTITION BY tla_name) AS region_ordinal, * EXCLUDE (ordinal)
FROM numbered
