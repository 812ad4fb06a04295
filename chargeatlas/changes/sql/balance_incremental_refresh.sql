WITH motor_vehicle_raw AS (SELECT * EXCLUDE (last_change_id) FROM vehicle_register_merge),
     charging_station AS (SELECT station_cols FROM station_document_merge)
SELECT * FROM ${balance_through_2024}
