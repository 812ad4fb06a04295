WITH plugs AS (
    SELECT tla_name_key, first_operational_month, exact_kw * ifnull(g.connector_count, 1) AS kw
    FROM chosen_stations
    JOIN parsed_groups AS g USING (connector_list_raw)
    WHERE connector_status = 'OPERATIVE'
), amounts AS (
    SELECT tla_name, month_date, estimated_ev_demand_kwh, monthly_theoretical_output_kwh AS original_kwh,
           (ifnull(sum(kw), 0) * 8 * day(last_day(month_date)))::DECIMAL(24, 2) AS monthly_theoretical_output_kwh
    FROM regional_balance
    LEFT JOIN plugs ON tla_name_key = tla_name AND first_operational_month <= month_date
    GROUP BY 1, 2, 3, 4
)
SELECT tla_name, month_date, estimated_ev_demand_kwh, original_kwh AS monthly_theoretical_output_kwh,
       corrected.monthly_theoretical_output_kwh AS corrected_output_kwh, supply_demand_gap_kwh AS corrected_gap_kwh,
       connector_output_to_ev_input_rate AS corrected_rate
FROM ${gaps_and_ratios} AS corrected
