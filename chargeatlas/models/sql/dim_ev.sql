SELECT vehicle_id, ev_type, tla_name, first_registration_month_date,
       year(first_registration_month_date) AS first_registration_year,
       month(first_registration_month_date) AS first_registration_month,
       61.3::DECIMAL(10, 2) AS assumed_bev_battery_capacity_kwh, 0.5::DECIMAL(10, 4) AS assumed_phev_capacity_factor,
       800::DECIMAL(10, 2) AS assumed_monthly_distance_km, 400::DECIMAL(10, 2) AS assumed_range_per_charge_km,
       if(ev_type = 'BEV', 1, 0.5)::DECIMAL(10, 4) AS vehicle_capacity_factor,
       if(ev_type = 'BEV', 61.3, 30.65)::DECIMAL(10, 2) AS assumed_battery_capacity_kwh
FROM plug_in_vehicles
WHERE vehicle_id IS NOT NULL
