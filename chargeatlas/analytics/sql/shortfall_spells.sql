WITH marked AS (
    SELECT *, count(*) FILTER (supply_demand_gap_kwh >= 0) OVER (PARTITION BY tla_name ORDER BY month_date)
               AS good_months,
           max(month_date) OVER () AS last_month
    FROM regional_balance
)
SELECT tla_name, min(month_date) AS start_month, max(month_date) AS end_month, count(*) AS month_count,
       (-sum(supply_demand_gap_kwh))::DECIMAL(24, 2) AS shortfall_kwh,
       first(month_date ORDER BY supply_demand_gap_kwh, month_date) AS worst_month,
       bool_or(month_date = last_month) AS is_ongoing
FROM marked
WHERE supply_demand_gap_kwh < 0
GROUP BY tla_name, good_months
