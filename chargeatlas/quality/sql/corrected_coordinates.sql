WITH usable AS (
    SELECT correction_id, field_name, TRY_CAST(objectid AS DECIMAL(38, 0)) AS id,
           TRY_CAST(old_value AS DECIMAL(10, 6)) AS was, TRY_CAST(new_value AS DECIMAL(10, 6)) AS becomes
    FROM station_corrections
    WHERE becomes IS NOT NULL
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY id, field_name, was)
)
SELECT station_id, latitude AS latitude_raw, longitude_raw,
       ifnull(north.becomes, latitude) AS latitude, ifnull(east.becomes, longitude) AS longitude,
       north.correction_id AS latitude_correction_id, east.correction_id AS longitude_correction_id
FROM parsed_documents
LEFT JOIN usable AS north ON north.id = station_id AND north.field_name = 'latitude' AND north.was = latitude
LEFT JOIN usable AS east ON east.id = station_id AND east.field_name = 'longitude' AND east.was = longitude_raw
