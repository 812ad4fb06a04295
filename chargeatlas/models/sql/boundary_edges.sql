-- Every edge of the valid boundaries, with its ends in degrees (p, q) and as unit vectors (a, b).
WITH polygon_rows AS (
    SELECT boundary_row, generate_subscripts(polygons, 1) AS polygon_number, unnest(polygons) AS rings
    FROM parsed_boundaries
    WHERE is_valid_tla_geography
), ring_rows AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_number, unnest(rings) AS ring
    FROM polygon_rows
), edge_rows AS (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q
    FROM ring_rows
)
SELECT *,
       array_value(cos(radians(p[2])) * cos(radians(p[1])), cos(radians(p[2])) * sin(radians(p[1])),
                   sin(radians(p[2]))) AS a,
       array_value(cos(radians(q[2])) * cos(radians(q[1])), cos(radians(q[2])) * sin(radians(q[1])),
                   sin(radians(q[2]))) AS b
FROM edge_rows
