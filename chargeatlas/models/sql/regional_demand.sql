WITH spans AS (
    SELECT min(first_operational_month) AS earliest, max(first_operational_month) AS latest FROM parsed_documents
    UNION ALL
    SELECT min(first_registration_month_date), max(first_registration_month_date) FROM parsed_vehicles
), shared_months AS (
    SELECT unnest(generate_series(max(earliest), min(latest), INTERVAL 1 MONTH)[:240])::DATE AS month_date
    FROM spans
    HAVING count(earliest) = 2
), fleets AS (
    SELECT tla_name, month_date,
           count(*) FILTER (ev_type = 'BEV' AND first_registration_month_date = month_date) AS new_bev_count,
           count(*) FILTER (ev_type = 'PHEV' AND first_registration_month_date = month_date) AS new_phev_count,
           count(*) FILTER (ev_type = 'BEV' AND first_registration_month_date <= month_date) AS cumulative_bev_count,
           count(*) FILTER (ev_type = 'PHEV' AND first_registration_month_date <= month_date) AS cumulative_phev_count
    FROM plug_in_vehicles, shared_months
    WHERE tla_name IS NOT NULL AND first_registration_month_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (cumulative_bev_count + 0.5 * cumulative_phev_count)::DECIMAL(24, 4) AS cumulative_bev_equivalent_count,
       (136.222222222222 * new_bev_count + 68.111111111111 * new_phev_count)::DECIMAL(24, 2) AS new_ev_demand_kwh,
       (136.222222222222 * cumulative_bev_count + 68.111111111111 * cumulative_phev_count)::DECIMAL(24, 2)
           AS estimated_ev_demand_kwh,
       61.3::DECIMAL(10, 2) AS assumed_bev_battery_capacity_kwh, 0.5::DECIMAL(10, 4) AS assumed_phev_capacity_factor,
       800::DECIMAL(10, 2) AS assumed_monthly_distance_km, 400::DECIMAL(10, 2) AS assumed_range_per_charge_km,
       0.9::DECIMAL(10, 4) AS assumed_charging_efficiency, 1::DECIMAL(10, 4) AS assumed_public_charging_share
FROM fleets
