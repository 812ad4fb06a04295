WITH states AS (
    SELECT station_id, changed_at,
           CASE WHEN change_type IS DISTINCT FROM 'DELETE'
                THEN struct_pack(station_operator, tla_name_key, first_operational_month, operative_groups,
                                 operative_kw)
           END AS state
    FROM (FROM chosen_stations UNION ALL BY NAME FROM usable_station_changes)
    QUALIFY row_number() OVER (PARTITION BY station_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY changed_at NULLS FIRST)
)
SELECT station_id, count(state) OVER in_order AS version_number, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current, state.*
FROM turns
WINDOW in_order AS (PARTITION BY station_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
