-- Capacity in each row of months(month_date), from every combination of group, document and placement.
SELECT month_date, ifnull(tla_name, 'UNMATCHED') AS tla_name, count(DISTINCT station_id) AS station_count,
       count(*) FILTER (connector_status = 'OPERATIVE') AS active_connector_count,
       sum(if(connector_status = 'OPERATIVE', power_kw, 0)) AS operative_kw,
       (operative_kw * 8 * day(last_day(month_date)))::DECIMAL(24, 2) AS monthly_theoretical_output_kwh
FROM connector_groups
JOIN parsed_documents AS d USING (station_id)
JOIN station_regions USING (station_id)
JOIN months ON month_date >= d.first_operational_month
GROUP BY 1, 2
