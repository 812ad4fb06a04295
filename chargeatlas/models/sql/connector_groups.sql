SELECT station_id || '-' || connector_group_number AS connector_config_id, station_id, first_operational_month,
       g.* EXCLUDE (connector_list_raw, exact_kw)
FROM parsed_documents
JOIN parsed_groups AS g USING (connector_list_raw)
