WITH keyed_edges AS (
    SELECT tla_name_key, least(p, q) AS one_end, greatest(p, q) AS other_end
    FROM boundary_edges JOIN parsed_boundaries USING (boundary_row)
    WHERE p <> q AND tla_name_key IS NOT NULL
), pools AS (
    SELECT a.tla_name_key AS centre, b.tla_name_key AS tla_name
    FROM keyed_edges AS a JOIN keyed_edges AS b USING (one_end, other_end)
    UNION
    SELECT tla_name, tla_name FROM official_regions
)
SELECT centre AS tla_name, month_date, count(*) - 1 AS neighbour_count,
       sum(estimated_ev_demand_kwh)::DECIMAL(24, 2) AS pooled_demand_kwh,
       sum(monthly_theoretical_output_kwh)::DECIMAL(24, 2) AS pooled_supply_kwh,
       pooled_supply_kwh / nullif(pooled_demand_kwh, 0) AS pooled_ratio,
       bool_or(centre = pools.tla_name AND supply_demand_gap_kwh < 0) AND pooled_supply_kwh >= pooled_demand_kwh
           AS is_relieved
FROM pools
JOIN regional_balance USING (tla_name)
GROUP BY centre, month_date
