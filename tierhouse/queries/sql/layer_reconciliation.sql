WITH days AS (
    SELECT event_id, @utc_day(event_ts) AS event_date, current_day
    FROM bronze_events
    JOIN (SELECT event_id, @utc_day(event_ts) AS current_day FROM @silver_fct_events)
        USING (event_id)
)
SELECT
    event_date,
    count(*) AS bronze_rows,
    count(DISTINCT event_id) AS bronze_ids,
    count(DISTINCT event_id) FILTER (current_day <> event_date) AS moved_ids,
    count(DISTINCT event_id) FILTER (current_day = event_date) AS silver_events,
    silver_events AS gold_events
FROM days
GROUP BY event_date
