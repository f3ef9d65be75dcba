WITH landed AS (
    SELECT
        'bronze.customers_raw' AS table_name, load_id, file_name, loaded_at,
        customer_id AS raw_key, created_at AS raw_time
    FROM customers_raw
    UNION ALL
    SELECT 'bronze.orders_raw', load_id, file_name, loaded_at, order_id, order_ts FROM orders_raw
),
keyed AS (
    SELECT *, nullif(@id_or_null(raw_key), 0) AS id, @timestamp_or_null(raw_time) AS ts FROM landed
),
spans AS (
    SELECT table_name, id, min(loaded_at) AS oldest, max(loaded_at) AS newest
    FROM keyed
    GROUP BY ALL
)
SELECT
    table_name, load_id, file_name, loaded_at,
    count(*) AS row_count,
    count(*) - count(id) AS zero_key_rows,
    count(*) - count(ts) AS bad_time_rows,
    count(DISTINCT id) AS key_count,
    count(DISTINCT id) FILTER (loaded_at = oldest) AS new_keys,
    count(DISTINCT id) FILTER (loaded_at = newest) AS current_keys
FROM keyed
LEFT JOIN spans USING (table_name, id)
GROUP BY ALL
