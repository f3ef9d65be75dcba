WITH paused AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER in_order AS us
    FROM @silver_fct_events
    WHERE user_id <> ''
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (us IS NULL OR us >= 1800e6) OVER so_far AS n
    FROM paused
    WINDOW so_far AS (PARTITION BY user_id ORDER BY event_ts)
)
SELECT
    user_id,
    n AS visit_no,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY ALL
