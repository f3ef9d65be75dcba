SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC))::INT
        AS recency_rank,
    event_id, event_ts, event_name, product_id
FROM @silver_fct_events
WHERE user_id <> ''
QUALIFY recency_rank <= 3
