WITH RECURSIVE network AS (
    FROM chosen_stations WHERE tla_name_key IS NOT NULL
), origin AS (
    SELECT station_id FROM network WHERE is_fast ORDER BY operative_kw DESC, station_id LIMIT 1
), hops AS MATERIALIZED (
    SELECT from_id, to_id
    FROM station_distances
    WHERE km <= 400 AND from_id IN (SELECT station_id FROM network WHERE is_fast)
        AND to_id IN (SELECT station_id FROM network)
), visited(station_id, legs) USING KEY (station_id) AS (
    SELECT station_id, 0::BIGINT FROM origin
    UNION ALL
    SELECT DISTINCT to_id, legs + 1
    FROM visited JOIN hops ON from_id = station_id
    WHERE to_id NOT IN (SELECT station_id FROM recurring.visited)
)
SELECT station_id, is_fast, (FROM origin) AS origin_station_id, legs
FROM network
LEFT JOIN visited USING (station_id)
