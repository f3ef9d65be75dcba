SELECT
    session_id,
    arg_max(user_id, step) FILTER (user_id <> '') AS user_id,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    count(*) AS event_count,
    arg_min(page_path, step) FILTER (page_path <> '') AS entry_page,
    arg_max(page_path, step) FILTER (page_path <> '') AS exit_page,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    coalesce(sum(revenue) FILTER (event_name = 'purchase'), 0) AS revenue
FROM @session_steps
GROUP BY session_id
