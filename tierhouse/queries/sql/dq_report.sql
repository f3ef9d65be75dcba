WITH tested (table_name, column_name, test_name) AS (
    VALUES
        ('silver.fct_events', 'event_id', 'not_null'),
        ('silver.fct_events', 'event_id', 'unique'),
        ('silver.fct_events', 'event_name', 'not_null'),
        ('silver.dim_customer', 'customer_id', 'not_null'),
        ('silver.dim_customer', 'customer_id', 'unique'),
        ('silver.fct_orders', 'order_id', 'not_null'),
        ('silver.fct_orders', 'order_id', 'unique'),
        ('gold.mart_funnel_daily', 'event_date', 'not_null'),
        ('gold.mart_sales_daily', 'order_date', 'not_null'),
        ('gold.mart_product_popularity', 'product_id', 'not_null')
),
cells (column_name, cell) AS (
    SELECT unnest(['event_id', 'event_name']), unnest([event_id, event_name])
    FROM @silver_fct_events
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM @silver_dim_customer
    UNION ALL SELECT 'order_id', order_id::VARCHAR FROM @silver_fct_orders
    UNION ALL SELECT 'event_date', event_date::VARCHAR FROM @gold_funnel_daily
    UNION ALL SELECT 'order_date', order_date::VARCHAR FROM @gold_sales_daily
    UNION ALL SELECT 'product_id', product_id FROM @gold_product_popularity
)
SELECT
    table_name,
    column_name,
    test_name,
    sum(CASE
        WHEN test_name = 'not_null' AND cell IS NULL AND n > 0 THEN n
        WHEN test_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
        ELSE 0
    END)::BIGINT AS failures,
    failures = 0 AS passed
FROM tested
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY 1, 2, 3
