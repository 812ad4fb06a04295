WITH outside AS (
    FROM chosen_stations WHERE point_lon IS NOT NULL AND tla_name_key IS NULL
), points AS (
    SELECT point_lon, point_lat, 2 AS search_radius FROM outside
), closest AS (
    SELECT point_lon, point_lat, tla_name_key AS nearest_key, distance_km
    FROM ${point_ring_measures}
    JOIN parsed_boundaries USING (boundary_row)
    WHERE tla_name_key IS NOT NULL
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY point_lon, point_lat) + 1e-6
)
SELECT station_id, min(nearest_key) AS nearest_key, min(distance_km) AS distance_km, operative_kw
FROM outside
LEFT JOIN closest USING (point_lon, point_lat)
GROUP BY ALL
