WITH RECURSIVE made AS MATERIALIZED (
    SELECT
        page_path,
        lead(page_path) OVER in_order AS next_page,
        lead(event_name) OVER in_order = 'purchase' AS buys
    FROM @session_steps
    WHERE event_name = 'purchase' OR page_path <> ''
    WINDOW in_order AS (PARTITION BY session_id ORDER BY step)
    QUALIFY NOT bool_or(event_name = 'purchase') OVER in_order
),
valued (horizon, page_path, moves, probability) AS (
    SELECT 0, page_path, count(*), 0::DOUBLE FROM made GROUP BY page_path
    UNION ALL
    SELECT
        own.horizon + 1, made.page_path, count(*), avg(if(buys, 1, coalesce(ahead.probability, 0)))
    FROM made
    JOIN valued AS own USING (page_path)
    LEFT JOIN valued AS ahead ON ahead.page_path = next_page
    WHERE own.horizon < 10
    GROUP BY 1, 2
)
SELECT page_path, moves, probability FROM valued WHERE horizon = 10
