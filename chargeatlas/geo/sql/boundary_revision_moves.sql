WITH tla_boundaries_raw AS (FROM tla_boundaries_revised)
SELECT station_id, earlier.tla_name_key AS old_key, later.tla_name_key AS new_key,
       CASE WHEN old_key IS NULL THEN 'GAINED' WHEN new_key IS NULL THEN 'LOST' ELSE 'MOVED' END AS move_kind,
       earlier.operative_kw
FROM dim_charging_station AS earlier
JOIN ${dim_charging_station} AS later USING (station_id)
WHERE old_key IS DISTINCT FROM new_key
