SELECT * EXCLUDE (boundary_row, polygons)
FROM parsed_boundaries
