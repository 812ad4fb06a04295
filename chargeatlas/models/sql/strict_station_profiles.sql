WITH matches AS (
    SELECT station_id, texts['NAME'] AS station_name, texts['ADDRESS'] AS station_address,
           numerals['latitude']::DOUBLE AS latitude, numerals['longitude']::DOUBLE AS longitude,
           texts['OPERATOR'] AS operator, texts['OWNER'] AS owner, station_carparkcount AS car_park_count,
           texts['connectorsList'] AS connectors, texts['currentType'] AS current_type,
           first_operation_date AS first_operational_date, staion_hascarparkcost AS has_carpark_cost,
           station_haschargingcost AS has_charging_cost, station_hastouristattraction AS has_tourist_attraction,
           station_is24hours AS is_24_hours, texts['maxTimeLimit'] AS max_time_limit, connector_count,
           texts['GlobalID'] AS global_id,
           TRY_CAST(regexp_extract(unnest(regexp_extract_all(connectors, '\{[^}]*Status: Operative[^}]*\}')),
                                   '[0-9]+\.?[0-9]*') AS DECIMAL(18, 0))::BIGINT AS kw
    FROM parsed_documents
    WHERE doc IS NOT NULL
      AND (texts['OBJECTID'] IS NULL) = (station_id IS NULL)
      AND (texts['carParkCount'] IS NULL) = (station_carparkcount IS NULL)
      AND (texts['numberOfConnectors'] IS NULL) = (connector_count IS NULL)
      AND (texts['dateFirstOperational'] IS NULL) = (first_operation_date IS NULL)
      AND list_bool_and([(texts[k] IS NULL) = (numerals[k] IS NULL) FOR k IN ['latitude', 'longitude']])
      AND list_bool_and([(texts[k] IS NULL) = (booleans[k] IS NULL)
                         FOR k IN ['is24Hours', 'hasCarparkCost', 'hasTouristAttraction', 'hasChargingCost']])
)
SELECT * EXCLUDE (kw),
       (((sum(kw) * 20 + count(kw)) // (2 * count(kw)))::BIGINT * 0.1)::DECIMAL(20, 1) AS avg_kw_for_operative,
       count(*) AS operative_connector_count
FROM matches
GROUP BY ALL
