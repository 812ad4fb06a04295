SELECT month_date,
       row_number() OVER (PARTITION BY month_date ORDER BY connector_output_to_ev_input_rate, supply_demand_gap_kwh,
                          tla_name)
           AS shortfall_rank,
       tla_name, connector_output_to_ev_input_rate, supply_demand_gap_kwh,
       greatest(ceil(-supply_demand_gap_kwh / (400 * day(last_day(month_date)))), 0)::BIGINT AS chargers_needed
FROM regional_balance
WHERE estimated_ev_demand_kwh > 0
QUALIFY shortfall_rank <= 5
