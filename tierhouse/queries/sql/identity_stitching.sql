WITH RECURSIVE seen AS MATERIALIZED (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id
    FROM @silver_fct_events
    WHERE user_id <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS linked FROM seen AS a JOIN seen AS b USING (session_id)
),
reached (origin, user_id) AS (
    SELECT user_id, user_id
    FROM seen
    WHERE user_id NOT IN (SELECT user_id FROM links WHERE linked < user_id)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (user_id) WHERE linked > origin
)
SELECT user_id, min(origin) AS identity_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
