SELECT ifnull(tla_name_key, 'UNMATCHED') AS tla_name_key, month_date,
       count(*) FILTER (first_operational_month = month_date) AS new_stations,
       count(*) FILTER (first_operational_month = month_date AND is_fast) AS new_fast_stations,
       sum(if(first_operational_month = month_date, operative_kw, 0))::BIGINT AS new_kw,
       count(*) FILTER (first_operational_month <= month_date) AS total_stations,
       count(*) FILTER (first_operational_month <= month_date AND is_fast) AS total_fast_stations,
       sum(if(first_operational_month <= month_date, operative_kw, 0))::BIGINT AS total_kw
FROM chosen_stations, calendar_months
WHERE first_operational_month IS NOT NULL
GROUP BY 1, 2
