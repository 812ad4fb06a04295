SELECT model_name, column_name, sum(row_count)::BIGINT AS row_count,
       sum(if(value IS NULL, row_count, 0))::BIGINT AS failures
FROM checked_values
WHERE CASE model_name
          WHEN 'stg_vehicle_register' THEN column_name = 'vehicle_id'
          WHEN 'stg_charging_stations' THEN column_name IN ('station_id', 'latitude', 'longitude',
                                                            'first_operation_date',
                                                            'station_global_id', 'first_operational_month',
                                                            'station_geography')
          WHEN 'charging_station_10' THEN column_name = 'station_id'
          WHEN 'int_ev_select' THEN column_name IN ('vehicle_id', 'first_registration_month_date', 'ev_type')
          WHEN 'int_charging_stations_tla' THEN column_name IN ('station_id', 'station_global_id', 'mapping_status')
          WHEN 'int_rate_between_ev_input_and_connector_output'
              THEN column_name IN ('rate_sk', 'tla_name', 'month_date')
          WHEN 'dim_connector' THEN column_name IN ('connector_key', 'connector_config_id', 'station_id')
          WHEN 'dim_ev' THEN column_name <> 'tla_name'
          ELSE true
      END
GROUP BY 1, 2
