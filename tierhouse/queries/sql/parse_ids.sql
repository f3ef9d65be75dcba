SELECT
    source_column,
    raw_text,
    @id_or_null(raw_text) IS NOT NULL AS readable,
    coalesce(@id_or_null(raw_text), 0) AS id,
    count(*) AS row_count
FROM (
    SELECT 'customers_raw.customer_id' AS source_column, customer_id AS raw_text FROM customers_raw
    UNION ALL SELECT 'orders_raw.order_id', order_id FROM orders_raw
    UNION ALL SELECT 'orders_raw.customer_id', customer_id FROM orders_raw
)
GROUP BY 1, 2
