SELECT
    strftime(@utc_day(event_ts), '%Y%m')::INT AS event_month,
    ingest_source,
    count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT event_ts, ingest_source, false AS added FROM bronze_events
    UNION ALL
    SELECT event.event_ts, event.ingest_source, true
    FROM @routed_messages
    WHERE reason IS NULL AND self_stamped
)
GROUP BY ALL
