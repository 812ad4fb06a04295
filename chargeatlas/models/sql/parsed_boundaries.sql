-- Every boundary row with a row number and its polygons, read by rewriting the text as nested JSON lists.
WITH rewritten AS (
    SELECT *, row_number() OVER (ORDER BY tla_code, tla_name, tla_name_ascii, boundary_year, boundary_wkt)
               AS boundary_row,
           upper(regexp_extract(boundary_wkt, '^\s*(\w+)\s*\(', 1)) AS kind,
           translate(regexp_replace(regexp_replace(boundary_wkt, '^\s*\w+', ''), '([-\d.]+)\s+([-\d.]+)', '[\1,\2]',
                                    'g'),
                     '()', '[]') AS body
    FROM tla_boundaries_raw
), parsed AS (
    SELECT *, TRY_CAST(TRY_CAST(CASE kind WHEN 'POLYGON' THEN '[' || body || ']' WHEN 'MULTIPOLYGON' THEN body END
                                AS JSON)
                       AS DOUBLE[][][][]) AS polygons
    FROM rewritten
)
SELECT boundary_row, polygons,
       nullif(trim(tla_code, ' '), '') AS tla_code,
       nullif(trim(tla_name, ' '), '') AS tla_name,
       nullif(trim(tla_name_ascii, ' '), '') AS tla_name_ascii,
       upper(nullif(trim(tla_name_ascii, ' '), '')) AS tla_name_key,
       TRY_CAST(boundary_year AS DECIMAL(18, 0))::BIGINT AS boundary_year,
       nullif(trim(boundary_wkt, ' '), '') AS boundary_wkt,
       coalesce(list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1]
                               AND list_bool_and([abs(v[1]) <= 180 AND abs(v[2]) <= 90 FOR v IN ring])
                               FOR ring IN flatten(polygons)]), false) AS is_valid_tla_geography
FROM parsed
