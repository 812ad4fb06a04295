WITH registers AS (
    SELECT month_date, district_name, first_registration_month_date, ev_type
    FROM (FROM parsed_vehicles
          UNION ALL BY NAME
          FROM parsed_vehicle_changes WHERE vehicle_id IS NOT NULL AND changed_at IS NOT NULL)
    JOIN reporting_months ON ifnull(changed_at < month_end, true)
    QUALIFY rank() OVER (PARTITION BY month_date, vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'DELETE'
)
SELECT district_name AS tla_name, month_date,
       count(*) FILTER (ev_type = 'BEV') AS bev_count, count(*) FILTER (ev_type = 'PHEV') AS phev_count,
       (136.222222222222 * bev_count + 68.111111111111 * phev_count)::DECIMAL(24, 2) AS estimated_ev_demand_kwh
FROM registers
WHERE ev_type IS NOT NULL AND district_name IS NOT NULL AND first_registration_month_date <= month_date
GROUP BY 1, 2
