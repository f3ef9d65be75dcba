WITH new_customers AS @delivered_customers, new_orders AS @delivered_orders
SELECT
    table_name,
    rows_now AS rows_before,
    rows_now AS rows_during,
    CASE table_name
        WHEN 'silver.dim_customer' THEN (SELECT count(*) FROM @current_customers(new_customers))
        WHEN 'silver.fct_orders' THEN (SELECT count(*) FROM @current_orders(new_orders))
        WHEN 'gold.mart_sales_daily' THEN (SELECT count(*) FROM @sales_daily(new_orders))
        ELSE rows_now
    END AS rows_after
FROM @table_sizes
