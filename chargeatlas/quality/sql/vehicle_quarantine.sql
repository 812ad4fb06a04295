SELECT objectid, tla, motive_power, first_nz_registration_year, first_nz_registration_month, make, model, vehicle_type,
       vehicle_usage,
       concat_ws(',',
                 CASE WHEN vehicle_id IS NULL THEN 'bad_id' END,
                 CASE WHEN count(vehicle_id) OVER (PARTITION BY vehicle_id) > 1 THEN 'repeated_id' END,
                 CASE WHEN first_registration_month_date IS NULL OR first_registration_month NOT BETWEEN 1 AND 12
                      THEN 'bad_month' END,
                 CASE WHEN tla_name IS NULL THEN 'unknown_region' END,
                 CASE WHEN power IS NULL THEN 'no_motive_power' END) AS reasons
FROM parsed_vehicles
LEFT JOIN official_regions ON tla_name = district_name
QUALIFY reasons <> ''
