WITH plug_groups AS (
    SELECT *, ifnull(g.connector_count, 1) AS plugs, if(connector_status = 'OPERATIVE', plugs, 0) AS working
    FROM chosen_stations
    JOIN parsed_groups AS g USING (connector_list_raw)
)
SELECT ifnull(tla_name_key, 'UNMATCHED') AS tla_name_key, ifnull(upper(connector_type), 'unknown') AS plug_type,
       CASE WHEN power_kw IS NULL THEN 'UNRATED' WHEN power_kw < 50 THEN 'STANDARD' ELSE 'FAST' END AS power_band,
       sum(working)::BIGINT AS operative_plugs,
       sum(if(connector_status = 'INOPERATIVE', plugs, 0))::BIGINT AS inoperative_plugs,
       sum(if(connector_status = 'UNKNOWN', plugs, 0))::BIGINT AS unknown_plugs,
       sum(plugs)::BIGINT - operative_plugs - inoperative_plugs - unknown_plugs AS other_plugs,
       sum(if(station_is24hours, working, 0))::BIGINT AS all_hours_plugs,
       sum(if(NOT station_haschargingcost, working, 0))::BIGINT AS free_plugs
FROM plug_groups
GROUP BY 1, 2, 3
