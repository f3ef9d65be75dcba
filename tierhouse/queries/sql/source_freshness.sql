WITH landings (table_name, source, ts) AS (
    SELECT 'bronze.events', ingest_source, ingest_ts FROM bronze_events
    UNION ALL SELECT 'bronze.customers_raw', 'csv', loaded_at FROM customers_raw
    UNION ALL SELECT 'bronze.orders_raw', 'csv', loaded_at FROM orders_raw
),
paused AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER in_order AS us
    FROM landings
    WINDOW in_order AS (PARTITION BY table_name, source ORDER BY ts)
)
SELECT
    table_name,
    source,
    count(*) AS row_count,
    min(ts) AS first_landed,
    max(ts) AS last_landed,
    coalesce(max(us), 0) // 60000000 AS longest_silence_minutes
FROM paused
GROUP BY ALL
