WITH ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY event_id ORDER BY ingest_ts, event_ts, event_name, properties, ingest_source
    ) AS height
    FROM $input
),
winners AS (
    SELECT
        event_id,
        arg_max(event_ts, height) AS event_ts,
        arg_max(event_name, height) AS event_name,
        last(user_id ORDER BY height, user_id) FILTER (user_id IS NOT NULL) AS user_id,
        last(session_id ORDER BY height, session_id) FILTER (session_id IS NOT NULL) AS session_id,
        arg_max(properties, height) AS properties,
        max(ingest_ts) AS ingest_ts
    FROM ranked
    GROUP BY event_id
)
SELECT
    event_id, event_ts, event_name, user_id, session_id,
    product_id, page_path, revenue, properties, ingest_ts
FROM @with_properties(winners)
