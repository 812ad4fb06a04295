SELECT change_id, change_type, changed_at, published_at - changed_at > INTERVAL 24 HOUR AS is_late, vehicle_id,
       district_name, power AS motive_power, first_registration_year, first_registration_month, make AS vehicle_make,
       model AS vehicle_model, vehicle_type, vehicle_usage, first_registration_month_date
FROM parsed_vehicle_changes
WHERE vehicle_id IS NOT NULL AND changed_at IS NOT NULL
