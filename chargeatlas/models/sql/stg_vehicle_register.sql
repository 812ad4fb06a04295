SELECT vehicle_id, district_name, power AS motive_power, first_registration_year, first_registration_month,
       make AS vehicle_make, model AS vehicle_model, vehicle_type, vehicle_usage, first_registration_month_date
FROM parsed_vehicles
