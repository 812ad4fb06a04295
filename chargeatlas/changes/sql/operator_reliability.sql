SELECT upper(station_operator) AS operator_name, count(DISTINCT station_id) AS station_count,
       count(DISTINCT station_id) FILTER (operative_groups = 0) AS stations_with_downtime,
       sum(if(operative_groups = 0, seconds, 0)) / 3600 AS down_hours,
       weighted_avg(sign(operative_groups), seconds) AS uptime_share
FROM versions_in_year
GROUP BY 1
