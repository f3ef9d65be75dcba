SELECT
    'bronze.' || dataset || '_raw' AS table_name,
    file_name,
    loaded_at,
    count(*) AS row_count,
    count(DISTINCT load_id) AS loads
FROM @delivered_values
GROUP BY ALL
