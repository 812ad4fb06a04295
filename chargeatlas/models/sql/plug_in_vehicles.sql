SELECT vehicle_id, district_name AS tla_name, first_registration_month_date, power AS motive_power, ev_type,
       make AS vehicle_make, model AS vehicle_model, vehicle_type, vehicle_usage
FROM parsed_vehicles
WHERE ev_type IS NOT NULL
