WITH motor_vehicle_raw AS (
    SELECT objectid, ifnull(suggested_key, tla) AS tla, motive_power, first_nz_registration_year,
           first_nz_registration_month, make, model, vehicle_type, vehicle_usage
    FROM parsed_vehicles
    LEFT JOIN region_name_matching USING (district_name)
)
SELECT tla_name, month_date, original.estimated_ev_demand_kwh, original.connector_output_to_ev_input_rate,
       (respelt.estimated_ev_demand_kwh - original.estimated_ev_demand_kwh)::DECIMAL(24, 2) AS recovered_demand_kwh,
       respelt.supply_demand_gap_kwh AS recovered_gap_kwh, respelt.connector_output_to_ev_input_rate AS recovered_rate
FROM regional_balance AS original
JOIN ${regional_balance} AS respelt USING (tla_name, month_date)
