WITH headers AS (
    SELECT
        *,
        @csv_fields(header_line) AS names,
        if(
            dataset = 'customers',
            ['customer_id', 'email', 'country_code', 'created_at', 'signup_date'],
            ['order_id', 'customer_id', 'order_total', 'order_ts', 'currency']
        ) AS wanted
    FROM csv_files
    WHERE dataset IN ('customers', 'orders')
),
placed AS (
    SELECT
        *,
        [len(names) + 1 - list_position(list_reverse(names), name) FOR name IN wanted] AS places
    FROM headers
)
SELECT placed.*, @csv_fields(line_text) AS fields
FROM placed
LEFT JOIN (FROM csv_lines WHERE line_text NOT IN ('', chr(13))) USING (file_id)
