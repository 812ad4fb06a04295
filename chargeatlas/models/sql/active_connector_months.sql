SELECT connector_config_id, station_id, month_date, power_kw,
       if(connector_status = 'OPERATIVE', 1, 0)::BIGINT AS active_connector_flag,
       if(connector_status = 'OPERATIVE', power_kw * 8 * day(last_day(month_date)), 0)::DECIMAL(24, 2)
           AS theoretical_output_kwh
FROM connector_groups
JOIN calendar_months ON month_date >= first_operational_month
