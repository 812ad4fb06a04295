SELECT *
FROM checked_values
WHERE column_name IN ('vehicle_id', 'connector_config_id', 'connector_key', 'rate_sk', 'month_end_date', 'month_key')
   OR (model_name, column_name) = ('int_month_spine', 'month_date')
   OR (model_name IN ('stg_charging_stations', 'int_charging_stations_tla', 'charging_station_10')
       AND column_name IN ('station_id', 'station_global_id'))
