WITH per_load AS (
    SELECT *, struct_pack(email, country_code, created_at, signup_date) AS attributes
    FROM @typed_customers(customers_raw)
    QUALIFY height = max(height) OVER (PARTITION BY customer_id, loaded_at)
),
starts AS (
    FROM per_load
    QUALIFY attributes
        IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT
    customer_id,
    loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to,
    valid_to IS NULL AS is_current,
    attributes.*
FROM starts
