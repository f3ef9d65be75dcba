SELECT raw_text, @timestamp_or_null(raw_text) AS parsed, count(*) AS row_count
FROM (SELECT created_at AS raw_text FROM customers_raw UNION ALL SELECT order_ts FROM orders_raw)
GROUP BY raw_text
