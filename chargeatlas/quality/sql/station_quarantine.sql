SELECT station_id, station_cols,
       if(doc IS NULL, 'not_an_object', concat_ws(',',
           CASE WHEN station_id IS NULL THEN 'bad_id' END,
           CASE WHEN count(station_id) OVER (PARTITION BY station_id) > 1 THEN 'repeated_id' END,
           CASE WHEN station_global_id IS NULL THEN 'no_global_id' END,
           CASE WHEN count(station_global_id) OVER (PARTITION BY station_global_id) > 1 THEN 'repeated_global_id' END,
           CASE WHEN point_lon IS NULL THEN 'no_point' END,
           CASE WHEN first_operation_date IS NULL THEN 'bad_date' END)) AS reasons
FROM parsed_documents
QUALIFY reasons <> ''
