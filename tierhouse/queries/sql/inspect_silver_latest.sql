SELECT event_ts, event_name, product_id, revenue
FROM @silver_fct_events
ORDER BY ingest_ts DESC, event_id DESC
LIMIT 10
