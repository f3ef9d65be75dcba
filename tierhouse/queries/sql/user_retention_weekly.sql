WITH active AS (
    SELECT
        user_id,
        date_trunc('week', @utc_day(event_ts))::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM @silver_fct_events
    WHERE user_id <> ''
)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INT AS weeks_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention
FROM active
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY 1)
    USING (cohort_week)
GROUP BY 1, 2, 3
