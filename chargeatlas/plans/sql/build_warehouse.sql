SELECT 'dim_ev' AS model_name, 'table' AS stored_as, count(*) AS row_count FROM dim_ev
UNION ALL SELECT 'dim_connector', 'table', count(*) FROM dim_connector
UNION ALL SELECT 'int_rate_between_ev_input_and_connector_output', 'table', count(*) FROM regional_balance
UNION ALL SELECT 'stg_vehicle_register', 'view', count(*) FROM stg_vehicle_register
UNION ALL SELECT 'stg_charging_stations', 'view', count(*) FROM stg_charging_stations
UNION ALL SELECT 'stg_tla_boundaries', 'view', count(*) FROM stg_tla_boundaries
UNION ALL SELECT 'charging_station_10', 'view', count(*) FROM strict_station_profiles
UNION ALL SELECT 'matched_stations', 'view', count(*) FROM matched_stations
UNION ALL SELECT 'int_ev_select', 'view', count(*) FROM plug_in_vehicles
UNION ALL SELECT 'int_month_spine', 'view', count(*) FROM calendar_months
UNION ALL SELECT 'int_charging_connectors_disassembly', 'view', count(*) FROM connector_groups
UNION ALL SELECT 'int_status_of_connector', 'view', count(*) FROM connector_statuses
UNION ALL SELECT 'int_charging_stations_tla', 'view', count(*) FROM station_regions
UNION ALL SELECT 'int_count_monthly_output', 'view', count(*) FROM regional_supply
UNION ALL SELECT 'int_ev_tla_monthly', 'view', count(*) FROM regional_demand
UNION ALL SELECT 'dim_month', 'view', count(*) FROM calendar_months
UNION ALL SELECT 'fct_mismatch', 'view', count(*) FROM fct_mismatch
