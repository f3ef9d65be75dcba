WITH early AS (FROM bronze_events WHERE ingest_ts < TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT * FROM @funnel_daily(early) WHERE strftime(event_date, '%Y-%m') <> '2025-05'
UNION ALL
SELECT * FROM @gold_funnel_daily WHERE strftime(event_date, '%Y-%m') = '2025-05'
