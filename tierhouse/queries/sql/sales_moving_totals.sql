WITH mart AS @gold_sales_daily
SELECT
    a.order_date,
    currency,
    any_value(a.revenue) AS revenue,
    (sum(b.order_count) FILTER (b.order_date > a.order_date - 7))::BIGINT AS orders_7d,
    sum(b.revenue) FILTER (b.order_date > a.order_date - 7) AS revenue_7d,
    sum(b.revenue) FILTER (b.order_date >= date_trunc('month', a.order_date)) AS revenue_mtd,
    sum(b.revenue) FILTER (b.order_date = a.order_date - 7) AS revenue_week_before
FROM mart AS a
JOIN mart AS b USING (currency)
WHERE b.order_date <= a.order_date
GROUP BY 1, 2
