SELECT station_id, station_cols, change_id AS last_change_id
FROM usable_station_changes
WHERE recency = 1 AND change_type <> 'DELETE'
UNION ALL
SELECT station_id, station_cols, NULL
FROM parsed_documents ANTI JOIN usable_station_changes USING (station_id)
