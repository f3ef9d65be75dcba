SELECT
    strftime(@utc_day(event_ts), '%Y%m')::INT AS partition_month,
    count(*) AS row_count,
    count(DISTINCT event_id) AS event_ids,
    max(ingest_ts) AS last_ingest_ts
FROM bronze_events
GROUP BY ALL
