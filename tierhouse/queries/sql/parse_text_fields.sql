SELECT
    source_column,
    raw_text,
    if(
        source_column = 'customers_raw.country_code',
        upper(replace(trim(raw_text, ' '), 'ß', 'SS')),
        trim(raw_text, ' ')
    ) AS cleaned,
    regexp_matches(cleaned, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$') AS still_padded,
    count(*) AS row_count
FROM (
    SELECT 'customers_raw.email' AS source_column, email AS raw_text FROM customers_raw
    UNION ALL SELECT 'customers_raw.country_code', country_code FROM customers_raw
    UNION ALL SELECT 'orders_raw.currency', currency FROM orders_raw
)
GROUP BY 1, 2
