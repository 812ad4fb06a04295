WITH pauses AS (
    SELECT station_id, changed_at, changed_at - lag(changed_at) OVER (PARTITION BY station_id ORDER BY recency DESC)
               AS pause
    FROM usable_station_changes
), numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 1 HOUR) OVER (PARTITION BY station_id ORDER BY changed_at) AS burst
    FROM pauses
)
SELECT station_id, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at, count(*) AS change_count
FROM numbered
GROUP BY station_id, burst
HAVING change_count >= 3
