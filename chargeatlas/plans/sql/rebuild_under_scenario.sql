-- A BEV needs 75 * 1000 / 450 / 0.88 * 0.4 kWh a month in this scenario, and a PHEV 0.3 times that.
WITH amounts AS (
    SELECT tla_name, month_date, monthly_theoretical_output_kwh,
           ifnull(75.757575757576 * cumulative_bev_count + 22.727272727273 * cumulative_phev_count, 0)::DECIMAL(24, 2)
               AS estimated_ev_demand_kwh
    FROM regional_balance
    LEFT JOIN regional_demand USING (tla_name, month_date)
    QUALIFY month_date = max(month_date) OVER ()
)
SELECT tla_name, count(vehicle_id) AS ev_rows,
       sum(CASE ev_type WHEN 'BEV' THEN 75 WHEN 'PHEV' THEN 22.5 ELSE 0 END)::DECIMAL(24, 2) AS battery_capacity_kwh,
       month_date, estimated_ev_demand_kwh, connector_output_to_ev_input_rate
FROM ${gaps_and_ratios}
LEFT JOIN dim_ev USING (tla_name)
GROUP BY ALL
