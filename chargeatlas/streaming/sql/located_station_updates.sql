SELECT change_id, station_id, changed_at, longitude, latitude, tla_name_key, covering_boundaries, operative_kw
FROM described_station_changes
WHERE change_type <> 'DELETE' AND station_id IS NOT NULL
