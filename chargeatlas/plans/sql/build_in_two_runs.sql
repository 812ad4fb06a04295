SELECT model_name, if(model_name = 'dim_ev', 1, 2)::BIGINT AS completed_in_run, row_count
FROM build_warehouse
WHERE stored_as = 'table'
