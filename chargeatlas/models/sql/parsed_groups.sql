-- The groups of every distinct connector list.
WITH pieces AS (
    SELECT connector_list_raw,
           generate_subscripts(string_split(connector_list_raw, '},{'), 1) AS connector_group_number,
           trim(trim(unnest(string_split(connector_list_raw, '},{')), ' '), '{}') AS connector_raw
    FROM (SELECT DISTINCT connector_list_raw FROM parsed_documents)
), cut AS (
    SELECT *, string_split(connector_raw, ',') AS fields,
           list_transform([replace(lower(fields[2]), 'kw', ''), replace(lower(fields[5]), 'count:', '')],
                          lambda t: regexp_extract(t, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')) AS numerals
    FROM pieces
)
SELECT connector_list_raw, connector_group_number, connector_raw,
       nullif(trim(fields[1], ' '), '') AS current_type,
       TRY_CAST(TRY_CAST(numerals[1] AS DECIMAL(38, 0)) AS BIGINT) AS power_kw,
       nullif(trim(fields[3], ' '), '') AS connector_type,
       nullif(upper(trim(replace(lower(fields[4]), 'status:', ''), ' ')), '') AS connector_status,
       TRY_CAST(TRY_CAST(numerals[2] AS DECIMAL(38, 0)) AS BIGINT) AS connector_count,
       TRY_CAST(numerals[1] AS DECIMAL(18, 2)) AS exact_kw
FROM cut
