SELECT
    event_date,
    event_name,
    CASE WHEN a.users IS NULL THEN 'inserted' WHEN b.users IS NULL THEN 'deleted' ELSE 'updated' END
        AS outcome,
    a.sessions AS old_sessions, a.users AS old_users, a.event_count AS old_event_count,
    b.sessions, b.users, b.event_count
FROM @gold_funnel_daily AS a
FULL JOIN @realtime_events_to_gold AS b USING (event_date, event_name)
WHERE (a.sessions, a.users, a.event_count) IS DISTINCT FROM (b.sessions, b.users, b.event_count)
