SELECT ingest_source, event_name, count(*) AS row_count, count(DISTINCT event_id) AS event_ids
FROM (
    SELECT ingest_source, event_name, event_id FROM bronze_events
    UNION ALL SELECT 'seed', unnest(['page_view', 'product_view']), uuid()::VARCHAR
)
GROUP BY ALL
