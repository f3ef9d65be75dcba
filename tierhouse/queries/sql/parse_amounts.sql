SELECT
    order_total AS raw_text,
    @amount_or_null(order_total) IS NOT NULL AS readable,
    coalesce(@amount_or_null(order_total), 0) AS amount,
    count(*) AS row_count
FROM orders_raw
GROUP BY order_total
