WITH points AS (SELECT point_lon, point_lat, 0 AS search_radius FROM parsed_documents)
SELECT * FROM ${covered_points}
