-- Each row of points beside every boundary row that covers it.
WITH covering_polygons AS (
    SELECT point_lon, point_lat, boundary_row, polygon_number
    FROM point_ring_measures
    GROUP BY ALL
    HAVING min(distance_km) <= 1e-6 OR (min(ring_number) = 1 AND bool_and(winds_around = (ring_number = 1)))
)
SELECT point_lon, point_lat, boundary_row, tla_code, tla_name, tla_name_ascii, tla_name_key, boundary_year
FROM (SELECT DISTINCT point_lon, point_lat, boundary_row FROM covering_polygons)
JOIN parsed_boundaries USING (boundary_row)
