WITH motor_vehicle_raw AS (SELECT * EXCLUDE (last_change_id) FROM vehicle_register_merge)
SELECT * FROM ${dim_ev}
