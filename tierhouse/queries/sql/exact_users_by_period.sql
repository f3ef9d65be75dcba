SELECT
    period.grain,
    period.period_start,
    event_name,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions,
    count(*) AS event_count
FROM (SELECT *, unnest(@period_starts(event_ts)) AS period FROM @silver_fct_events)
GROUP BY ALL
