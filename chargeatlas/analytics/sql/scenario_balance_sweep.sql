-- The rates are whole numbers of 1e-12 kWh, because decimals would be divided as doubles.
WITH fractions AS (
    SELECT scenario_id, ifnull(hours_per_day, 8) AS hours,
           (ifnull(phev_capacity_factor, 0.5) * 10000)::HUGEINT AS factor,
           (ifnull(bev_battery_capacity_kwh, 61.3) * 100)::HUGEINT * (ifnull(monthly_distance_km, 800) * 100)::HUGEINT
               * (ifnull(public_charging_share, 1) * 10000)::HUGEINT * 1000000 AS above,
           nullif((ifnull(range_per_charge_km, 400) * 100)::HUGEINT
                  * (ifnull(charging_efficiency, 0.9) * 10000)::HUGEINT, 0)
               AS below,
           (2 * above * 10000 + below) // (2 * below) AS bev_rate,
           (2 * above * factor + below) // (2 * below) AS phev_rate
    FROM demand_scenarios
), amounts AS (
    SELECT scenario_id, tla_name, month_date,
           (ifnull((cumulative_bev_count * bev_rate + cumulative_phev_count * phev_rate + 5000000000) // 10000000000,
                   0)::BIGINT
               * 0.01)::DECIMAL(24, 2) AS estimated_ev_demand_kwh,
           (monthly_theoretical_output_kwh * 0.125 * hours)::DECIMAL(24, 2) AS monthly_theoretical_output_kwh
    FROM fractions, regional_balance LEFT JOIN regional_demand USING (tla_name, month_date)
)
SELECT * FROM ${gaps_and_ratios}
