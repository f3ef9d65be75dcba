SELECT
    @utc_day(event_ts) AS event_date,
    event_name,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) AS event_count
FROM @current_events($input)
GROUP BY ALL
