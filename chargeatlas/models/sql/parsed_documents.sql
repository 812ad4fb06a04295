-- Every station row beside its typed values.
SELECT *,
       TRY_CAST(TRY_CAST(numerals['OBJECTID'] AS DECIMAL(38, 0)) AS BIGINT) AS station_id,
       TRY_CAST(numerals['latitude'] AS DECIMAL(10, 6)) AS latitude,
       TRY_CAST(numerals['longitude'] AS DECIMAL(10, 6)) AS longitude_raw,
       try_strptime(regexp_extract(texts['dateFirstOperational'], '^ *(\d\d?/\d\d?/\d{4}) *$', 1), '%d/%m/%Y')::DATE
           AS first_operation_date,
       nullif(trim(texts['NAME'], ' '), '') AS station_name,
       nullif(trim(texts['OPERATOR'], ' '), '') AS station_operator,
       nullif(trim(texts['OWNER'], ' '), '') AS station_owner,
       nullif(trim(texts['ADDRESS'], ' '), '') AS station_address,
       booleans['is24Hours'] AS station_is24hours,
       TRY_CAST(TRY_CAST(numerals['carParkCount'] AS DECIMAL(38, 0)) AS BIGINT) AS station_carparkcount,
       booleans['hasCarparkCost'] AS staion_hascarparkcost,
       nullif(trim(texts['maxTimeLimit'], ' '), '') AS station_maxtimelimit,
       booleans['hasTouristAttraction'] AS station_hastouristattraction,
       booleans['hasChargingCost'] AS station_haschargingcost,
       upper(trim(texts['GlobalID'], ' ')) AS station_global_id,
       TRY_CAST(TRY_CAST(numerals['numberOfConnectors'] AS DECIMAL(38, 0)) AS BIGINT) AS connector_count,
       nullif(trim(texts['connectorsList'], ' '), '') AS connector_list_raw,
       if(station_id = 160478 AND longitude_raw = 76.088402, 176.088402, longitude_raw)::DECIMAL(10, 6) AS longitude,
       date_trunc('month', first_operation_date)::DATE AS first_operational_month,
       CASE WHEN abs(longitude) <= 180 AND abs(latitude) <= 90 THEN longitude::DOUBLE END AS point_lon,
       CASE WHEN abs(longitude) <= 180 AND abs(latitude) <= 90 THEN latitude::DOUBLE END AS point_lat
FROM document_values
