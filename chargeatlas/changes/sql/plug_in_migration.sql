WITH states AS (
    FROM (FROM parsed_vehicles UNION ALL BY NAME FROM parsed_vehicle_changes WHERE changed_at IS NOT NULL)
    WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, changed_at
                               ORDER BY change_id DESC, ev_type IS NULL, district_name DESC, ev_type DESC) = 1
), steps AS (
    SELECT vehicle_id, lag(district_name) OVER in_order AS from_district, district_name AS to_district, ev_type
    FROM states
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY changed_at NULLS FIRST)
    QUALIFY change_type <> 'DELETE' AND ev_type IS NOT NULL
        AND lag(if(change_type = 'DELETE', NULL, ev_type)) OVER in_order IS NOT NULL
)
SELECT from_district, to_district, count(DISTINCT vehicle_id) AS vehicle_count,
       count(*) FILTER (ev_type = 'BEV') AS bev_moves, count(*) FILTER (ev_type = 'PHEV') AS phev_moves
FROM steps
WHERE from_district <> to_district
GROUP BY ALL
