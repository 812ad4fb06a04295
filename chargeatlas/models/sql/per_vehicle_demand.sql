SELECT vehicle_id, tla_name, first_registration_month_date, ev_type,
       if(ev_type = 'BEV', 1, 0.5)::DECIMAL(10, 4) AS charging_demand_factor,
       if(ev_type = 'BEV', 122.6, 61.3)::DECIMAL(22, 12) AS battery_side_monthly_demand_kwh,
       if(ev_type = 'BEV', 136.222222222222, 68.111111111111)::DECIMAL(22, 12) AS charger_side_monthly_demand_kwh
FROM plug_in_vehicles
WHERE tla_name IS NOT NULL AND first_registration_month_date IS NOT NULL
