SELECT
    customer_id,
    currency,
    country_code,
    count(order_id) AS order_count,
    coalesce(sum(order_total), 0) AS revenue,
    min(order_ts) AS first_order_ts,
    max(order_ts) AS last_order_ts,
    last(order_id ORDER BY order_ts NULLS FIRST, order_id) AS last_order_id
FROM @silver_dim_customer
LEFT JOIN @silver_fct_orders USING (customer_id)
WHERE customer_id <> 0
GROUP BY ALL
