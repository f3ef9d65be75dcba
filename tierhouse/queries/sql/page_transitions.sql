SELECT
    from_page,
    to_page,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT
        page_path AS from_page,
        lead(page_path) OVER (PARTITION BY session_id ORDER BY step) AS to_page
    FROM @session_steps
    WHERE page_path <> ''
)
GROUP BY 1, 2
