WITH landed AS (FROM orders_raw UNION ALL BY NAME FROM @delivered_orders)
SELECT
    merged.*,
    CASE
        WHEN earlier.order_id IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM @current_orders(landed) AS merged
LEFT JOIN @silver_fct_orders AS earlier ON earlier.order_id = merged.order_id
