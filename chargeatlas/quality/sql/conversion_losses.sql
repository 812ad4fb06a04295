WITH fields AS (
    SELECT 'motor_vehicle_raw' AS source_table,
           unnest(['objectid', 'first_nz_registration_year', 'first_nz_registration_month']) AS field_name,
           unnest([objectid, first_nz_registration_year, first_nz_registration_month]) AS written,
           unnest(numbers) IS NULL AS is_lost, false AS is_broken
    FROM parsed_vehicles
    UNION ALL
    SELECT 'charging_station', entry.key, texts[entry.key], entry.value, doc IS NULL
    FROM parsed_documents, unnest(map_entries(MAP {
        'OBJECTID': station_id IS NULL, 'latitude': latitude IS NULL, 'longitude': longitude_raw IS NULL,
        'dateFirstOperational': first_operation_date IS NULL, 'carParkCount': station_carparkcount IS NULL,
        'numberOfConnectors': connector_count IS NULL, 'is24Hours': station_is24hours IS NULL,
        'hasCarparkCost': staion_hascarparkcost IS NULL, 'hasChargingCost': station_haschargingcost IS NULL,
        'hasTouristAttraction': station_hastouristattraction IS NULL})) AS entries(entry)
    UNION ALL
    SELECT 'charging_station',
           'connectorsList.'
               || unnest(['current_type', 'power_kw', 'connector_type', 'connector_status', 'connector_count']),
           unnest([current_type, replace(lower(string_split(connector_raw, ',')[2]), 'kw', ''), connector_type,
                   connector_status, replace(lower(string_split(connector_raw, ',')[5]), 'count:', '')]),
           unnest([current_type IS NULL, power_kw IS NULL, connector_type IS NULL, connector_status IS NULL,
                   connector_count IS NULL]),
           false
    FROM connector_groups
    UNION ALL
    SELECT 'tla_boundaries_raw', 'boundary_year', boundary_year, TRY_CAST(boundary_year AS DECIMAL(18, 0)) IS NULL, false
    FROM tla_boundaries_raw
)
SELECT source_table, field_name, count(*) AS row_count,
       count(*) FILTER (ifnull(trim(written, ' '), '') = '' AND NOT is_broken) AS blank_values,
       count(*) FILTER (is_lost AND NOT is_broken) - blank_values AS unreadable_values,
       count(*) FILTER (is_broken) AS broken_documents
FROM fields
GROUP BY 1, 2
