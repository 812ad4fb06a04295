WITH strays AS (
    SELECT station_id, latitude, longitude
    FROM parsed_documents ANTI JOIN covered_station_points USING (point_lon, point_lat)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), attempts AS (
    SELECT latitude, longitude, unnest([1, 2, 3, 4]) AS attempt,
           unnest(['SWAP', 'FLIP_LATITUDE', 'ADD_100', 'SUBTRACT_360']) AS repair,
           unnest([longitude, -latitude, latitude, latitude]) AS lat,
           unnest([latitude, longitude, longitude + 100, longitude - 360]) AS lon
    FROM strays
), points AS (
    SELECT lon::DOUBLE AS point_lon, lat::DOUBLE AS point_lat, 0 AS search_radius
    FROM attempts
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), fixes AS (
    SELECT latitude, longitude, repair, lat, lon, tla_name_key
    FROM attempts JOIN ${covered_points} ON point_lon = lon::DOUBLE AND point_lat = lat::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY attempt, tla_name_key) = 1
)
SELECT station_id, latitude, longitude, ifnull(repair, 'NONE') AS repair, lat::DECIMAL(10, 6) AS new_latitude,
       lon::DECIMAL(10, 6) AS new_longitude, tla_name_key
FROM strays
LEFT JOIN fixes USING (latitude, longitude)
