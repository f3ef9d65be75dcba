SELECT
    table_name,
    rows_then AS rows_first,
    if(table_name LIKE 'silver.%', rows_now, rows_then) AS rows_stopped,
    rows_now AS rows_resumed
FROM @table_sizes
