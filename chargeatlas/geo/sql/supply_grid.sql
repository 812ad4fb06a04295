SELECT cells_per_degree, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
       floor(latitude * cells_per_degree)::BIGINT AS cell_y, count(*) AS station_count,
       count(*) FILTER (is_fast) AS fast_station_count, sum(operative_kw)::BIGINT AS operative_kw,
       count(DISTINCT upper(station_operator)) AS operator_count
FROM chosen_stations, unnest([1, 10, 100]::BIGINT[]) AS levels(cells_per_degree)
WHERE longitude IS NOT NULL
GROUP BY ALL
