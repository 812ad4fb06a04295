-- The distance between every two stations that have a point, each station with itself included.
WITH placed AS (
    SELECT station_id, radians(point_lon) AS lon, radians(point_lat) AS lat
    FROM chosen_stations WHERE point_lon IS NOT NULL
)
SELECT a.station_id AS from_id, b.station_id AS to_id,
       2 * 6371.0088 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat)
                                 * sin((a.lon - b.lon) / 2) ** 2)) AS km
FROM placed AS a, placed AS b
