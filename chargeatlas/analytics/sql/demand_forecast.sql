WITH recent AS (
    SELECT *, year(month_date) * 12 + month(month_date) AS t
    FROM regional_balance
    QUALIFY dense_rank() OVER (ORDER BY month_date DESC) <= 24
), fits AS (
    SELECT tla_name, covar_pop(estimated_ev_demand_kwh, t) / var_pop(t) AS slope,
           avg(estimated_ev_demand_kwh) AS mean_kwh,
           max(t) - avg(t) AS lead_months, max(month_date) AS last_month,
           arg_max(monthly_theoretical_output_kwh / day(last_day(month_date)), t) AS daily_kwh
    FROM recent
    GROUP BY tla_name
    HAVING count(*) > 1
)
SELECT tla_name, (last_month + to_months(months_ahead::INT))::DATE AS month_date, months_ahead,
       greatest(mean_kwh + slope * (lead_months + months_ahead), 0) AS forecast_demand_kwh,
       (daily_kwh * day(last_day(month_date)))::DECIMAL(24, 2) AS supply_kwh,
       forecast_demand_kwh - supply_kwh > 0.01 AS is_shortfall
FROM fits, range(1, 13) AS horizon(months_ahead)
