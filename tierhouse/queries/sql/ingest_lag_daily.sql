SELECT
    @utc_day(ingest_ts) AS ingest_date,
    ingest_source,
    count(*) AS row_count,
    count(*) FILTER (ms < 0) AS early_rows,
    count(*) FILTER (ms > 300000) AS late_rows,
    list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS median_lag_ms,
    list(ms ORDER BY ms)[(count(*) * 95 + 99) // 100] AS p95_lag_ms,
    max(ms) AS max_lag_ms,
    max(ingest_ts) AS last_ingest_ts
FROM (
    SELECT *, floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000)::BIGINT AS ms
    FROM bronze_events
)
GROUP BY 1, 2
