SELECT md5(connector_config_id) AS connector_key, g.*, station_global_id, tla_name_key
FROM connector_groups AS g
LEFT JOIN station_regions USING (station_id)
