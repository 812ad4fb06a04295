WITH reports AS (
    SELECT *, change_type <> 'DELETE' AND operative_groups = 0 AS is_down,
           lead(changed_at) OVER in_order AS next_at, lead(change_type) OVER in_order AS next_type
    FROM usable_station_changes
    WINDOW in_order AS (PARTITION BY station_id ORDER BY recency DESC)
), islands AS (
    SELECT *, recency - row_number() OVER (PARTITION BY station_id ORDER BY recency) AS island
    FROM reports
    WHERE is_down
)
SELECT first(change_id ORDER BY recency DESC) AS start_change_id, station_id, min(changed_at) AS started_at,
       first(next_at ORDER BY recency) AS ended_at, count(*) AS down_reports,
       CASE WHEN ended_at IS NULL THEN 'OPEN' WHEN first(next_type ORDER BY recency) = 'DELETE' THEN 'REMOVED'
            ELSE 'RESTORED' END AS outcome
FROM islands
GROUP BY station_id, island
