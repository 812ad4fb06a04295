-- Every station row with its region and the summary of its own connector list.
WITH lists AS (
    SELECT connector_list_raw, count(*) AS group_count,
           count(*) FILTER (connector_status = 'OPERATIVE') AS operative_groups,
           sum(power_kw) FILTER (connector_status = 'OPERATIVE') AS operative_kw,
           bool_or(connector_status = 'OPERATIVE' AND power_kw >= 50) AS is_fast
    FROM parsed_groups
    GROUP BY ALL
), places AS (
    SELECT point_lon, point_lat, min(tla_name_key) AS tla_name_key, count(*) AS covering_boundaries
    FROM covered_station_points
    GROUP BY ALL
)
SELECT d.* REPLACE (if(d.point_lon IS NULL, NULL, longitude) AS longitude,
                    if(d.point_lon IS NULL, NULL, latitude) AS latitude),
       tla_name_key, coalesce(covering_boundaries, 0) AS covering_boundaries, coalesce(group_count, 0) AS group_count,
       coalesce(operative_groups, 0) AS operative_groups, coalesce(operative_kw, 0)::BIGINT AS operative_kw,
       coalesce(is_fast, false) AS is_fast
FROM parsed_documents AS d
LEFT JOIN lists USING (connector_list_raw)
LEFT JOIN places USING (point_lon, point_lat)
