WITH declared (table_name, names) AS (
    VALUES
        ('bronze.events', [
            'event_id', 'event_name', 'user_id', 'session_id', 'properties', 'ingest_source', '_raw'
        ]),
        ('bronze.customers_raw', [
            'load_id', 'file_name',
            'customer_id', 'email', 'country_code', 'created_at', 'signup_date'
        ]),
        ('bronze.orders_raw', [
            'load_id', 'file_name', 'order_id', 'customer_id', 'order_total', 'order_ts', 'currency'
        ])
),
records (table_name, record) AS (
    SELECT 'bronze.events', to_json(e) FROM bronze_events AS e
    UNION ALL SELECT 'bronze.customers_raw', to_json(c) FROM customers_raw AS c
    UNION ALL SELECT 'bronze.orders_raw', to_json(o) FROM orders_raw AS o
),
cells AS (
    SELECT table_name, column_name, record IS NOT NULL AS is_row, record ->> column_name AS cell
    FROM (SELECT table_name, unnest(names) AS column_name FROM declared)
    LEFT JOIN records USING (table_name)
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND cell IS NULL) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_rows,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell)) AS max_length
FROM cells
GROUP BY ALL
