SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS step
FROM @silver_fct_events
WHERE session_id <> ''
