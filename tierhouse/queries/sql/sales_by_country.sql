SELECT
    date_trunc('month', @utc_day(order_ts))::DATE AS order_month,
    if(customer_id <> 0 AND country_code <> '', country_code, 'unknown') AS country_code,
    currency,
    count(*) AS order_count,
    count(DISTINCT nullif(customer_id, 0)) AS customers,
    sum(order_total) AS revenue
FROM @silver_fct_orders
LEFT JOIN @silver_dim_customer USING (customer_id)
GROUP BY 1, 2, 3
