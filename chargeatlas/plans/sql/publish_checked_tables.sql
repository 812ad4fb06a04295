SELECT model_name, row_count, count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed,
       sum(failures)::BIGINT AS failures, bool_and(passed) AS published
FROM build_warehouse
JOIN check_report USING (model_name)
WHERE stored_as = 'table'
GROUP BY 1, 2
