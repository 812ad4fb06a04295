SELECT 'int_charging_stations_tla' AS model_name, 'tla_code' AS column_name, tla_code AS orphan_value,
       count(*) AS row_count
FROM matched_stations ANTI JOIN parsed_boundaries USING (tla_code)
GROUP BY ALL
UNION ALL
SELECT model_name, 'tla_name', tla_name, count(*)
FROM (SELECT 'int_ev_select' AS model_name, tla_name FROM plug_in_vehicles WHERE tla_name IS NOT NULL
      UNION ALL
      SELECT 'int_count_monthly_output', upper(tla_name) FROM regional_supply)
ANTI JOIN official_regions USING (tla_name)
GROUP BY ALL
