-- A real load_id is random; the file's number stands in for it.
SELECT
    load_id, file_name, loaded_at,
    v[1] AS order_id, v[2] AS customer_id, v[3] AS order_total, v[4] AS order_ts, v[5] AS currency
FROM @delivered_values
WHERE dataset = 'orders'
