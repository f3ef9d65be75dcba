SELECT
    period.grain,
    period.period_start,
    currency,
    count(*) AS order_count,
    count(DISTINCT nullif(customer_id, 0)) AS customers,
    sum(order_total) AS revenue
FROM (SELECT *, unnest(@period_starts(order_ts)) AS period FROM @silver_fct_orders)
GROUP BY ALL
