-- levenshtein counts bytes here. The keys are ASCII, so any other letter can stand in as one unmatched byte.
WITH names AS (
    SELECT district_name, count(*) AS vehicle_rows, count(ev_type) AS ev_rows
    FROM parsed_vehicles
    WHERE district_name NOT IN (FROM official_regions)
    GROUP BY ALL
), closest AS (
    SELECT district_name, tla_name AS suggested_key,
           levenshtein(regexp_replace(district_name, '[^[:ascii:]]', '~', 'g'), tla_name) AS edit_distance
    FROM official_regions, names
    WHERE edit_distance <= 3
    QUALIFY row_number() OVER (PARTITION BY district_name ORDER BY edit_distance, tla_name) = 1
)
FROM names
LEFT JOIN closest USING (district_name)
