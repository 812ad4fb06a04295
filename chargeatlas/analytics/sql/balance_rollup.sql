WITH totals AS (
    SELECT name AS tla_name, year_number, count(*) AS region_months,
           count(*) FILTER (supply_demand_gap_kwh < 0) AS shortfall_months,
           sum(estimated_ev_demand_kwh)::DECIMAL(24, 2) AS demand_kwh,
           sum(monthly_theoretical_output_kwh)::DECIMAL(24, 2) AS supply_kwh
    FROM regional_balance, unnest([tla_name, 'all']) AS names(name), unnest([year(month_date), 0]) AS years(year_number)
    GROUP BY 1, 2
)
SELECT this.*, this.supply_kwh / nullif(this.demand_kwh, 0) AS supply_ratio,
       this.demand_kwh / this.region_months / nullif(earlier.demand_kwh / earlier.region_months, 0)
           AS demand_growth_factor,
       this.supply_kwh / this.region_months / nullif(earlier.supply_kwh / earlier.region_months, 0)
           AS supply_growth_factor
FROM totals AS this
LEFT JOIN totals AS earlier ON earlier.tla_name = this.tla_name AND earlier.year_number = this.year_number - 1
