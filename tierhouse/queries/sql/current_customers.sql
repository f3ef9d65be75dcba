SELECT * EXCLUDE (loaded_at, height)
FROM @typed_customers($input)
QUALIFY height = max(height) OVER (PARTITION BY customer_id)
