WITH closest AS (
    SELECT from_id, to_id, km, operative_kw AS kw
    FROM station_distances
    JOIN chosen_stations ON station_id = to_id
    WHERE is_fast AND from_id <> to_id
    QUALIFY km <= min(km) OVER (PARTITION BY from_id) + 1e-6
)
SELECT station_id, min(to_id) AS nearest_station_id, min(km) AS distance_km, arg_min(kw, to_id) AS nearest_operative_kw
FROM chosen_stations
LEFT JOIN closest ON from_id = station_id
WHERE point_lon IS NOT NULL
GROUP BY ALL
