WITH customers AS (
    FROM (SELECT *, coalesce(@id_or_null(customer_id), 0) AS key FROM customers_raw)
    QUALIFY row_number() OVER (
        PARTITION BY key
        ORDER BY (loaded_at, customer_id, email, country_code, created_at, signup_date) DESC
    ) = 1
),
orders AS (
    FROM (SELECT *, coalesce(@id_or_null(order_id), 0) AS key FROM orders_raw)
    QUALIFY row_number() OVER (
        PARTITION BY key
        ORDER BY (loaded_at, order_id, customer_id, order_total, order_ts, currency) DESC
    ) = 1
),
losses (table_name, key, column_name, raw_text, loaded_at) AS (
    SELECT 'silver.dim_customer', key, 'customer_id', customer_id, loaded_at
    FROM customers WHERE @id_or_null(customer_id) IS NULL
    UNION ALL SELECT 'silver.dim_customer', key, 'created_at', created_at, loaded_at
    FROM customers WHERE @timestamp_or_null(created_at) IS NULL
    UNION ALL SELECT 'silver.dim_customer', key, 'signup_date', signup_date, loaded_at
    FROM customers WHERE @date_or_null(signup_date) IS NULL
    UNION ALL SELECT 'silver.fct_orders', key, 'order_id', order_id, loaded_at
    FROM orders WHERE @id_or_null(order_id) IS NULL
    UNION ALL SELECT 'silver.fct_orders', key, 'customer_id', customer_id, loaded_at
    FROM orders WHERE @id_or_null(customer_id) IS NULL
    UNION ALL SELECT 'silver.fct_orders', key, 'order_total', order_total, loaded_at
    FROM orders WHERE @amount_or_null(order_total) IS NULL
    UNION ALL SELECT 'silver.fct_orders', key, 'order_ts', order_ts, loaded_at
    FROM orders WHERE @timestamp_or_null(order_ts) IS NULL
)
SELECT * FROM losses
