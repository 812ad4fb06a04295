SELECT feed, date_trunc('month', published_at)::DATE AS month_date, count(DISTINCT change_id) AS change_count,
       count(*) - change_count AS redelivered_copies,
       count(DISTINCT change_id) FILTER (changed_at IS NULL) AS undated_changes,
       count(DISTINCT change_id) FILTER (published_at - changed_at > INTERVAL 24 HOUR) AS late_changes,
       count(DISTINCT change_id) FILTER (changed_at < date_trunc('month', published_at)) AS restating_changes,
       max(epoch(published_at - changed_at)) / 3600 AS longest_delay_hours
FROM (SELECT 'motor_vehicle_changes' AS feed, * FROM motor_vehicle_changes
      UNION ALL BY NAME
      SELECT 'charging_station_changes' AS feed, * FROM charging_station_changes)
GROUP BY 1, 2
