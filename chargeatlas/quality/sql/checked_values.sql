-- Every value of every checked model, as text. The point of a station stands under the name station_geography.
WITH model_rows AS (
    SELECT 'stg_vehicle_register' AS model_name, to_json(t) AS content FROM stg_vehicle_register AS t
    UNION ALL SELECT 'stg_charging_stations', to_json(struct_insert(t, station_geography := point_lon))
              FROM stg_charging_stations AS t
    UNION ALL SELECT 'charging_station_10', to_json(t) FROM strict_station_profiles AS t
    UNION ALL SELECT 'int_ev_select', to_json(t) FROM plug_in_vehicles AS t
    UNION ALL SELECT 'int_month_spine',
                     to_json({month_date: month_date, month_end_date: last_day(month_date),
                              year_number: year(month_date),
                              month_key: strftime(month_date, '%Y%m'), month_number: month(month_date)})
              FROM calendar_months
    UNION ALL SELECT 'int_charging_connectors_disassembly', to_json(t) FROM connector_groups AS t
    UNION ALL SELECT 'int_status_of_connector', to_json(t) FROM connector_statuses AS t
    UNION ALL SELECT 'int_charging_stations_tla', to_json(t) FROM station_regions AS t
    UNION ALL SELECT 'int_count_monthly_output', to_json(t) FROM regional_supply AS t
    UNION ALL SELECT 'int_ev_tla_monthly', to_json(t) FROM regional_demand AS t
    UNION ALL SELECT 'int_rate_between_ev_input_and_connector_output', to_json(t) FROM regional_balance AS t
    UNION ALL SELECT 'dim_connector', to_json(t) FROM dim_connector AS t
    UNION ALL SELECT 'dim_ev', to_json(t) FROM dim_ev AS t
), cells AS (
    SELECT model_name, unnest(json_keys(content)) AS column_name, unnest(content ->> '$.*') AS value
    FROM model_rows
)
SELECT *, count(*) AS row_count
FROM cells
GROUP BY ALL
