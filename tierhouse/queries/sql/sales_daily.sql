SELECT
    @utc_day(order_ts) AS order_date,
    currency,
    count(*) AS order_count,
    sum(order_total) AS revenue
FROM @current_orders($input)
GROUP BY ALL
