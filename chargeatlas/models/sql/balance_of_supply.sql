-- The balance of regional_demand against the rows of supply.
WITH sides AS (
    SELECT tla_name, month_date, estimated_ev_demand_kwh AS needed, 0 AS offered FROM regional_demand
    UNION ALL
    SELECT upper(tla_name), month_date, 0, monthly_theoretical_output_kwh FROM supply
), grid AS (
    FROM official_regions, (SELECT month_date FROM regional_demand INTERSECT SELECT month_date FROM supply)
), amounts AS (
    SELECT md5(tla_name || '|' || month_date) AS rate_sk, tla_name, month_date,
           ifnull(sum(needed), 0)::DECIMAL(24, 2) AS estimated_ev_demand_kwh,
           ifnull(sum(offered), 0)::DECIMAL(24, 2) AS monthly_theoretical_output_kwh
    FROM grid
    LEFT JOIN sides USING (tla_name, month_date)
    GROUP BY ALL
)
SELECT * FROM ${gaps_and_ratios}
