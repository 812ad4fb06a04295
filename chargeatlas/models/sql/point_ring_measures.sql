-- For each row of points(point_lon, point_lat, search_radius) and each ring near it: the distance in km, and
-- whether the ring winds around the point. Every edge of such a ring is visited.
WITH probes AS (
    SELECT DISTINCT *, array_value(cos(radians(point_lat)) * cos(radians(point_lon)),
                                   cos(radians(point_lat)) * sin(radians(point_lon)), sin(radians(point_lat))) AS v
    FROM points
    WHERE point_lon IS NOT NULL
), boxes AS (
    SELECT boundary_row, polygon_number, ring_number,
           array_value(min(a[1]), min(a[2]), min(a[3])) AS low, array_value(max(a[1]), max(a[2]), max(a[3])) AS high,
           max(array_distance(a, b)) AS slack
    FROM boundary_edges
    GROUP BY ALL
), near AS MATERIALIZED (
    SELECT point_lon, point_lat, v, boundary_row, polygon_number, ring_number
    FROM probes
    JOIN boxes ON greatest(low[1] - v[1], v[1] - high[1], low[2] - v[2], v[2] - high[2], low[3] - v[3], v[3] - high[3])
                  <= slack + search_radius
), arcs AS (
    SELECT *, array_cross_product(a, array_value(b[1] - a[1], b[2] - a[2], b[3] - a[3])) AS n,
           array_cross_product(n, a) AS ahead_of_a, array_cross_product(b, n) AS behind_b
    FROM boundary_edges
)
SELECT point_lon, point_lat, boundary_row, polygon_number, ring_number,
       abs(sum(atan2(array_dot_product(v, n),
                     array_dot_product(a, b) - array_dot_product(a, v) * array_dot_product(b, v)))) > pi()
                         AS winds_around,
       6371.0088 * min(CASE WHEN array_dot_product(v, ahead_of_a) > 0 AND array_dot_product(v, behind_b) > 0
                            THEN asin(abs(array_dot_product(v, n)) / sqrt(array_dot_product(n, n)))
                            ELSE 2 * asin(least(array_distance(v, a), array_distance(v, b)) / 2) END) AS distance_km
FROM near
JOIN arcs USING (boundary_row, polygon_number, ring_number)
GROUP BY ALL
