SELECT
    table_name,
    strftime(@utc_day(ts), '%Y%m')::INT AS partition_month,
    count(*) AS row_count,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (
    SELECT 'bronze.events' AS table_name, event_ts AS ts FROM bronze_events
    UNION ALL SELECT 'bronze.customers_raw', loaded_at FROM customers_raw
    UNION ALL SELECT 'bronze.orders_raw', loaded_at FROM orders_raw
)
GROUP BY ALL
