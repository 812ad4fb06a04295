FROM (VALUES
    ('int_ev_select', 'motive_power', ['ELECTRIC', 'PLUGIN PETROL HYBRID'], true),
    ('int_ev_select', 'ev_type', ['BEV', 'PHEV'], true),
    ('dim_ev', 'ev_type', ['BEV', 'PHEV'], true),
    ('int_month_spine', 'month_number', range(1, 13)::VARCHAR[], true),
    ('int_status_of_connector', 'active_connector', ['0', '1'], true),
    ('int_status_of_connector', 'negative_connector', ['0', '1'], true),
    ('int_status_of_connector', 'unknown_status', ['0', '1'], true),
    ('int_charging_stations_tla', 'mapping_status', ['MATCHED', 'UNMATCHED'], true),
    ('stg_vehicle_register', 'first_registration_month', range(1, 13)::VARCHAR[], false),
    ('int_charging_connectors_disassembly', 'connector_status', ['OPERATIVE', 'INOPERATIVE', 'UNKNOWN'], false),
    ('int_charging_connectors_disassembly', 'current_type', ['AC', 'DC'], false)
) AS lists(model_name, column_name, allowed, is_declared)
