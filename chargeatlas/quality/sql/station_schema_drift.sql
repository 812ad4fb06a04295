WITH all_documents AS (
    SELECT 'charging_station' AS source_table, TRY_CAST(station_cols AS JSON) AS doc FROM charging_station
    UNION ALL
    SELECT 'charging_station_changes', TRY_CAST(station_cols AS JSON) FROM charging_station_changes
), entries AS (
    SELECT source_table, unnest(json_keys(doc)) AS json_key, unnest(json_type(doc, '$.*')) AS found_type
    FROM all_documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT source_table, json_key,
       CASE WHEN found_type = 'VARCHAR' THEN 'string' WHEN found_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found_type) END AS json_type,
       count(*) AS document_count,
       json_key IN ('OBJECTID', 'GlobalID', 'NAME', 'OPERATOR', 'OWNER', 'ADDRESS', 'maxTimeLimit', 'currentType',
                    'latitude',
                    'longitude', 'dateFirstOperational', 'is24Hours', 'hasCarparkCost', 'hasTouristAttraction',
                    'hasChargingCost', 'carParkCount', 'numberOfConnectors', 'connectorsList') AS is_expected
FROM entries
GROUP BY ALL
