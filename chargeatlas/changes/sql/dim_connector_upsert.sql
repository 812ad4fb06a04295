WITH charging_station AS (SELECT station_cols FROM station_document_merge)
SELECT * FROM ${dim_connector}
