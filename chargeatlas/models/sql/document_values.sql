-- Every station row beside its values as text, as numerals and as booleans, each a map by key.
WITH objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(station_cols AS JSON)) = 'OBJECT' THEN station_cols END AS doc
    FROM charging_station
), read AS (
    SELECT *, map_from_entries(list_transform(json_keys(doc), lambda k: (k, doc ->> ('/' || k)))) AS texts
    FROM objects
)
SELECT *,
       map(map_keys(texts), list_transform(map_values(texts),
           lambda t: nullif(regexp_extract(t, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'), ''))) AS numerals,
       map(map_keys(texts), list_transform(map_values(texts),
           lambda t: CASE WHEN regexp_full_match(t, '(?i) *(true|t|yes|y|on|1) *') THEN true
                          WHEN regexp_full_match(t, '(?i) *(false|f|no|n|off|0) *') THEN false END)) AS booleans
FROM read
