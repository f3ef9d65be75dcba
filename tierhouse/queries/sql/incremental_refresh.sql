WITH all_customers AS (FROM customers_raw UNION ALL BY NAME FROM @delivered_customers),
all_orders AS (FROM orders_raw UNION ALL BY NAME FROM @delivered_orders),
facts AS @merge_events_incremental,
sizes (table_name, row_count, tests_run, has_null_day) AS (
    SELECT 'silver.fct_events', count(*), 3, false FROM facts
    UNION ALL SELECT 'silver.dim_customer', count(*), 2, false
    FROM @current_customers(all_customers)
    UNION ALL SELECT 'silver.fct_orders', count(*), 2, false FROM @current_orders(all_orders)
    UNION ALL SELECT 'gold.mart_funnel_daily', count(*), 1, false FROM @realtime_events_to_gold
    UNION ALL SELECT 'gold.mart_sales_daily', count(*), 1, count(*) > count(order_date)
    FROM @sales_daily(all_orders)
    UNION ALL SELECT 'gold.mart_product_popularity', count(*), 1, false
    FROM (SELECT DISTINCT if(product_id = '', 'unknown', product_id) FROM facts)
)
SELECT
    table_name,
    row_count,
    tests_run::BIGINT AS tests_run,
    has_null_day::BIGINT AS tests_failed,
    if(has_null_day, 'failed', 'ok') AS status
FROM sizes
