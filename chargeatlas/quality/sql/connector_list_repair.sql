WITH braced AS (
    SELECT station_id, regexp_extract_all(connector_list_raw, '\{([^{}]*)\}', 1) AS contents FROM parsed_documents
), numbered AS (
    SELECT station_id, generate_subscripts(contents, 1) AS connector_group_number, unnest(contents) AS content
    FROM braced
)
SELECT station_id, connector_group_number,
       nullif(upper(trim(split_part(content, ',', 1), ' ')), '') AS current_type,
       TRY_CAST(replace(regexp_extract(content, '(?i)(\d+([.,]\d+)?) *kw', 1), ',', '.') AS DECIMAL(10, 2)) AS power_kw,
       nullif(trim(regexp_extract(content, '(?is)kw,(.*?)status:', 1), ' ,'), '') AS connector_type,
       nullif(upper(trim(regexp_extract(content, '(?i)status:([^,]*)', 1), ' ')), '') AS connector_status,
       TRY_CAST(regexp_extract(content, '(?i)count: *(\d+)', 1) AS BIGINT) AS connector_count
FROM numbered
