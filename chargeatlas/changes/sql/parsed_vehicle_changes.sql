WITH motor_vehicle_raw AS (SELECT DISTINCT * FROM motor_vehicle_changes)
SELECT * FROM ${parsed_vehicles}
