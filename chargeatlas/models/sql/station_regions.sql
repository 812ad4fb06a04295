SELECT station_id, station_global_id, point_lon, point_lat, tla_code, tla_name, tla_name_ascii, tla_name_key,
       boundary_year, if(tla_code IS NULL, 'UNMATCHED', 'MATCHED') AS mapping_status
FROM parsed_documents
LEFT JOIN covered_station_points USING (point_lon, point_lat)
