SELECT district_name, changed_at::DATE - age::INT AS window_start, count(*) AS change_count,
       count(*) FILTER (ev_type = 'BEV') AS bev_changes, count(*) FILTER (ev_type = 'PHEV') AS phev_changes,
       count(*) FILTER (published_at - changed_at > INTERVAL 24 HOUR) AS late_changes
FROM parsed_vehicle_changes, range(7) AS days(age)
WHERE change_type <> 'DELETE' AND changed_at IS NOT NULL AND district_name IS NOT NULL
GROUP BY ALL
