SELECT objectid, tla, motive_power, first_nz_registration_year, first_nz_registration_month, make, model, vehicle_type,
       vehicle_usage, change_id AS last_change_id
FROM (FROM parsed_vehicles
      UNION ALL BY NAME
      FROM parsed_vehicle_changes WHERE vehicle_id IS NOT NULL AND changed_at IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY vehicle_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'DELETE'
