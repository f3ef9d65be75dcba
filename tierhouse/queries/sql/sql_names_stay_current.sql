WITH all_events AS @events_with_messages,
new_customers AS @delivered_customers,
new_orders AS @delivered_orders,
at_start AS (
    SELECT table_name, rows_now AS rows_start FROM @table_sizes
    UNION ALL SELECT 'bronze.events', count(*) FROM bronze_events
    UNION ALL SELECT 'bronze.customers_raw', count(*) FROM customers_raw
    UNION ALL SELECT 'bronze.orders_raw', count(*) FROM orders_raw
),
streamed (table_name, size) AS (
    SELECT 'bronze.events', count(*) FROM all_events
    UNION ALL SELECT 'silver.fct_events', count(*) FROM @current_events(all_events)
    UNION ALL SELECT 'gold.mart_funnel_daily', count(*) FROM @funnel_daily(all_events)
    UNION ALL SELECT
        'gold.mart_product_popularity', count(DISTINCT if(product_id = '', 'unknown', product_id))
    FROM @current_events(all_events)
),
reloaded (table_name, size) AS (
    SELECT 'bronze.customers_raw', count(*) FROM new_customers
    UNION ALL SELECT 'bronze.orders_raw', count(*) FROM new_orders
    UNION ALL SELECT 'silver.dim_customer', count(*) FROM @current_customers(new_customers)
    UNION ALL SELECT 'silver.fct_orders', count(*) FROM @current_orders(new_orders)
    UNION ALL SELECT 'gold.mart_sales_daily', count(*) FROM @sales_daily(new_orders)
)
SELECT
    table_name,
    rows_start,
    coalesce(streamed.size, rows_start) AS rows_realtime,
    coalesce(reloaded.size, streamed.size) AS rows_batch
FROM at_start
LEFT JOIN streamed USING (table_name)
LEFT JOIN reloaded USING (table_name)
