SELECT
    event_id,
    count(*) AS deliveries,
    count(DISTINCT payload) AS variants,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts,
    count(DISTINCT payload) FILTER (is_latest) > 1 AS tied
FROM (
    SELECT
        event_id,
        ingest_ts,
        struct_pack(event_ts, event_name, user_id, session_id, properties) AS payload,
        ingest_ts = max(ingest_ts) OVER (PARTITION BY event_id) AS is_latest
    FROM bronze_events
)
GROUP BY event_id
HAVING count(*) > 1
