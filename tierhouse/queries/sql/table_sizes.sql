-- The six derived tables' sizes as of the close of May 2025, and now.
WITH early_events AS (FROM bronze_events WHERE ingest_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
early_customers AS (FROM customers_raw WHERE loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
early_orders AS (FROM orders_raw WHERE loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT
    'silver.fct_events' AS table_name,
    (SELECT count(*) FROM @current_events(early_events)) AS rows_then,
    (SELECT count(*) FROM @silver_fct_events) AS rows_now
UNION ALL SELECT
    'silver.dim_customer',
    (SELECT count(*) FROM @current_customers(early_customers)),
    (SELECT count(*) FROM @silver_dim_customer)
UNION ALL SELECT
    'silver.fct_orders',
    (SELECT count(*) FROM @current_orders(early_orders)),
    (SELECT count(*) FROM @silver_fct_orders)
UNION ALL SELECT
    'gold.mart_funnel_daily',
    (SELECT count(*) FROM @funnel_daily(early_events)),
    (SELECT count(*) FROM @gold_funnel_daily)
UNION ALL SELECT
    'gold.mart_sales_daily',
    (SELECT count(*) FROM @sales_daily(early_orders)),
    (SELECT count(*) FROM @gold_sales_daily)
UNION ALL SELECT
    'gold.mart_product_popularity',
    (
        SELECT count(DISTINCT if(product_id = '', 'unknown', product_id))
        FROM @current_events(early_events)
    ),
    (SELECT count(*) FROM @gold_product_popularity)
