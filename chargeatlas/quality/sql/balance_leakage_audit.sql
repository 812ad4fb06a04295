WITH sides AS (
    SELECT 'DEMAND' AS side, tla_name, month_date, estimated_ev_demand_kwh AS lost_kwh FROM regional_demand
    UNION ALL
    SELECT 'SUPPLY', tla_name, month_date, ifnull(monthly_theoretical_output_kwh, 0) FROM regional_supply
)
SELECT *,
       CASE WHEN (side, tla_name) = ('SUPPLY', 'UNMATCHED') THEN 'UNMATCHED'
            WHEN upper(tla_name) IN (SELECT upper(tla_name) FROM parsed_boundaries WHERE tla_name_key IS NOT NULL)
            THEN 'DISPLAY_NAME'
            ELSE 'UNOFFICIAL' END AS reason
FROM sides
WHERE month_date IN (SELECT month_date FROM regional_balance) AND upper(tla_name) NOT IN (FROM official_regions)
