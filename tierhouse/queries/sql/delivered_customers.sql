-- A real load_id is random; the file's number stands in for it.
SELECT
    load_id, file_name, loaded_at,
    v[1] AS customer_id, v[2] AS email, v[3] AS country_code,
    v[4] AS created_at, v[5] AS signup_date
FROM @delivered_values
WHERE dataset = 'customers'
