SELECT districts.label AS district_name, kinds.label AS vehicle_type, usages.label AS vehicle_usage,
       count(*) AS vehicle_count,
       count(*) FILTER (ev_type = 'BEV') AS bev_count, count(*) FILTER (ev_type = 'PHEV') AS phev_count,
       count(ev_type) / count(*) AS ev_share,
       (136.222222222222 * bev_count + 68.111111111111 * phev_count)::DECIMAL(24, 2) AS monthly_demand_kwh
FROM parsed_vehicles AS v,
     unnest(['all', ifnull(v.district_name, 'unknown')]) AS districts(label),
     unnest(['all', ifnull(nullif(upper(trim(v.vehicle_type, ' ')), ''), 'unknown')]) AS kinds(label),
     unnest(['all', ifnull(nullif(upper(trim(v.vehicle_usage, ' ')), ''), 'unknown')]) AS usages(label)
GROUP BY 1, 2, 3
