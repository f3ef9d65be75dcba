WITH landed AS @events_with_messages,
bronze AS (
    SELECT strftime(@utc_day(event_ts), '%Y%m')::INT AS event_month, count(*) AS bronze_rows
    FROM landed
    GROUP BY ALL
),
silver AS (
    SELECT
        strftime(@utc_day(event_ts), '%Y%m')::INT AS event_month,
        count(*) AS events,
        max(ingest_ts) AS last_ingest_ts
    FROM @current_events(landed)
    GROUP BY ALL
)
SELECT event_month, bronze_rows, coalesce(events, 0) AS silver_events, last_ingest_ts
FROM bronze
LEFT JOIN silver USING (event_month)
