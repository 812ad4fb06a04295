-- levenshtein counts bytes here, so the letters of each pair are first renamed to single bytes.
WITH near AS (
    SELECT from_id, to_id, km, upper(a.station_name) AS name_a, upper(b.station_name) AS name_b,
           ifnull(upper(a.station_operator) = upper(b.station_operator), false) AS same_operator,
           array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM station_distances
    JOIN chosen_stations AS a ON a.station_id = from_id
    JOIN chosen_stations AS b ON b.station_id = to_id
    WHERE from_id < to_id AND km <= 0.05
)
SELECT from_id AS station_id_a, to_id AS station_id_b, km * 1000 AS distance_m,
       levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes)) AS name_distance, same_operator
FROM near
WHERE name_distance <= 2
