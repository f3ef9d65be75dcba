WITH landed AS (FROM customers_raw UNION ALL BY NAME FROM @delivered_customers)
SELECT
    merged.customer_id,
    if(earlier.customer_id IS NULL, 'inserted', 'updated') AS outcome,
    merged.* EXCLUDE (customer_id),
    earlier.email AS old_email,
    earlier.country_code AS old_country_code,
    earlier.created_at AS old_created_at,
    earlier.signup_date AS old_signup_date
FROM @current_customers(landed) AS merged
LEFT JOIN @silver_dim_customer AS earlier ON earlier.customer_id = merged.customer_id
WHERE earlier IS DISTINCT FROM merged
