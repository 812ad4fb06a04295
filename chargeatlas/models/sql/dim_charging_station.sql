SELECT station_id, station_name, station_operator, first_operational_month, longitude, latitude, tla_name_key,
       group_count, operative_groups, operative_kw, is_fast
FROM chosen_stations
