SELECT rate_sk, balance.tla_name, month_date, connector_output_to_ev_input_rate, boundary.tla_name AS tla_display_name,
       CASE WHEN month_date IN (FROM calendar_months) THEN month_date END AS calendar_month_date
FROM regional_balance AS balance
JOIN parsed_boundaries AS boundary ON tla_name_key = balance.tla_name
