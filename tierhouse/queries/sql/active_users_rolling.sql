WITH active AS (
    SELECT DISTINCT
        user_id,
        @utc_day(event_ts) AS seen,
        min(seen) OVER (PARTITION BY user_id) AS first_seen
    FROM @silver_fct_events
    WHERE user_id <> ''
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (first_seen = event_date) AS new_users,
    count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT seen AS event_date FROM active)
JOIN active ON seen BETWEEN event_date - 29 AND event_date
GROUP BY event_date
