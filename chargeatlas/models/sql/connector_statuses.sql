SELECT connector_config_id, first_operational_month,
       (connector_status IS NOT DISTINCT FROM 'OPERATIVE')::BIGINT AS active_connector,
       (connector_status IS NOT DISTINCT FROM 'INOPERATIVE')::BIGINT AS negative_connector,
       (connector_status IS NOT DISTINCT FROM 'UNKNOWN')::BIGINT AS unknown_status
FROM connector_groups
