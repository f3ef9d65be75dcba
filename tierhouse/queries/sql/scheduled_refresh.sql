SELECT
    table_name,
    rows_now AS row_count,
    count(*) AS tests_run,
    count(*) FILTER (NOT passed) AS tests_failed,
    if(bool_and(passed), 'ok', 'failed') AS status
FROM @table_sizes
JOIN @dq_report USING (table_name)
GROUP BY 1, 2
