WITH dated AS (
    SELECT 'motor_vehicle_raw' AS source_table, first_registration_month_date AS month_date FROM parsed_vehicles
    UNION ALL
    SELECT 'charging_station', first_operational_month FROM parsed_documents
), spans AS (
    SELECT source_table, min(month_date) AS first_month, max(month_date) AS last_month,
           max(first_month) OVER () AS shared_first_month, min(last_month) OVER () AS shared_last_month
    FROM dated
    GROUP BY source_table
)
SELECT spans.*, count(*) AS row_count, count(*) - count(month_date) AS undated_rows,
       count(*) FILTER (month_date < shared_first_month) AS earlier_rows,
       count(*) FILTER (month_date > shared_last_month) AS later_rows
FROM spans
JOIN dated USING (source_table)
GROUP BY ALL
