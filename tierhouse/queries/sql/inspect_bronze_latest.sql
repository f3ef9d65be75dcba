SELECT event_ts, event_name, user_id, properties
FROM bronze_events
ORDER BY ingest_ts DESC, event_ts DESC, event_name DESC, user_id DESC NULLS LAST, properties DESC
LIMIT 10
