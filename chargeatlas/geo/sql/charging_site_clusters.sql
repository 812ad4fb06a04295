WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_id, to_id FROM station_distances WHERE km <= 0.5
), connected AS (
    FROM links
    UNION
    SELECT connected.from_id, links.to_id FROM connected JOIN links ON links.from_id = connected.to_id
)
SELECT from_id AS station_id, min(to_id) AS cluster_id, count(*) AS cluster_size,
       sum(operative_kw)::BIGINT AS cluster_operative_kw
FROM connected
JOIN chosen_stations ON station_id = to_id
GROUP BY from_id
