SELECT table_name, key_value, count(*) AS row_count, min(ts) AS first_landed, max(ts) AS last_landed
FROM (
    SELECT 'bronze.events' AS table_name, event_id AS key_value, ingest_ts AS ts FROM bronze_events
    UNION ALL SELECT 'bronze.customers_raw', customer_id, loaded_at FROM customers_raw
    UNION ALL SELECT 'bronze.orders_raw', order_id, loaded_at FROM orders_raw
)
GROUP BY ALL
HAVING count(*) > 1
