WITH operators AS (
    SELECT ifnull(tla_name_key, 'UNMATCHED') AS tla_name_key,
           ifnull(upper(station_operator), 'unknown') AS operator_name,
           count(*) AS station_count, sum(operative_kw)::BIGINT AS operative_kw
    FROM chosen_stations
    GROUP BY 1, 2
)
SELECT own.*, own.operative_kw / nullif(sum(rival.operative_kw), 0) AS kw_share,
       1 + count(*) FILTER (rival.operative_kw > own.operative_kw) AS share_rank,
       sum(rival.operative_kw ** 2) / nullif(sum(rival.operative_kw), 0) ** 2 AS region_concentration
FROM operators AS own
JOIN operators AS rival USING (tla_name_key)
GROUP BY 1, 2, 3, 4
