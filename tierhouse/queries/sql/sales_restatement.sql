WITH early AS (FROM orders_raw WHERE loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT
    order_date,
    currency,
    coalesce(reported.order_count, 0) AS reported_orders,
    coalesce(reported.revenue, 0) AS reported_revenue,
    coalesce(restated.order_count, 0) AS restated_orders,
    coalesce(restated.revenue, 0) AS restated_revenue
FROM @sales_daily(early) AS reported
FULL JOIN @gold_sales_daily AS restated USING (order_date, currency)
WHERE order_date < DATE '2025-06-01'
