SELECT ifnull(tla_name_key, 'UNMATCHED') AS tla_name_key, month_date, count(*) AS station_count,
       sum(operative_groups)::BIGINT AS operative_groups, sum(operative_kw)::BIGINT AS operative_kw,
       (sum(operative_kw) * 8 * day(last_day(month_date)))::DECIMAL(24, 2) AS monthly_theoretical_output_kwh
FROM station_history
JOIN reporting_months ON first_operational_month <= month_date
WHERE ifnull(valid_from < month_end, true) AND ifnull(valid_to >= month_end, true)
GROUP BY 1, 2
