SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY changed_at DESC, change_id DESC) AS recency
FROM described_station_changes
WHERE station_id IS NOT NULL AND changed_at IS NOT NULL
