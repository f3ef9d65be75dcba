WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM @silver_dim_customer
    WHERE customer_id <> 0
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, @utc_day(order_ts))::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS buyers,
    count(*) AS order_count,
    buyers / cohort_size AS buyer_share
FROM members
JOIN @silver_fct_orders USING (customer_id)
WHERE months_since >= 0
GROUP BY 1, 2, 3
