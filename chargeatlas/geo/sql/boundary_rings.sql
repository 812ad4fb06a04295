SELECT tla_code, tla_name_key, boundary_year, polygon_number, ring_number, count(*) + 1 AS vertex_count,
       min(p[2]) AS min_lat, max(p[2]) AS max_lat, sum(2 * 6371.0088 * asin(array_distance(a, b) / 2)) AS length_km,
       bool_or(abs(p[1] - q[1]) > 180) AS crosses_antimeridian
FROM boundary_edges
JOIN parsed_boundaries USING (boundary_row)
GROUP BY boundary_row, 1, 2, 3, 4, 5
