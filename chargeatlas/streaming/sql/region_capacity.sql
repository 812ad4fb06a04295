WITH charging_station AS (SELECT station_cols FROM station_document_merge)
SELECT ifnull(tla_name_key, 'UNMATCHED') AS tla_name_key, count(*) AS station_count,
       count(*) FILTER (operative_groups > 0) AS working_station_count, count(*) FILTER (is_fast) AS fast_station_count,
       sum(operative_kw)::BIGINT AS operative_kw
FROM ${dim_charging_station}
GROUP BY 1
