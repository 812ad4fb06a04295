WITH lists AS (
    SELECT connector_list_raw, sum(connector_count) AS plugs, count(*) AS entries, count(connector_count) AS readable
    FROM parsed_groups
    GROUP BY ALL
)
SELECT station_id, connector_count AS declared_count, ifnull(plugs, 0)::BIGINT AS listed_count,
       ifnull(entries, 0) AS group_count, ifnull(entries - readable, 0) AS unreadable_groups,
       CASE WHEN entries IS NULL THEN 'NO_LIST' WHEN readable < entries THEN 'UNREADABLE'
            WHEN connector_count IS NULL THEN 'NOT_DECLARED' WHEN connector_count <> plugs THEN 'DIFFERENT' END
                AS finding
FROM parsed_documents
LEFT JOIN lists USING (connector_list_raw)
WHERE station_id IS NOT NULL AND finding IS NOT NULL
