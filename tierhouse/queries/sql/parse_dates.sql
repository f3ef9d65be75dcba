SELECT signup_date AS raw_text, @date_or_null(signup_date) AS parsed, count(*) AS row_count
FROM customers_raw
GROUP BY signup_date
