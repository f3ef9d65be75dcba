WITH paths AS (
    SELECT
        min(event_ts) AS started_at,
        string_agg(
            list_position(['page_view', 'product_view', 'add_to_cart', 'purchase'], event_name),
            '' ORDER BY step
        ) AS stages
    FROM @session_steps
    GROUP BY session_id
)
SELECT
    @utc_day(started_at) AS start_date,
    count(*) AS sessions,
    count(*) FILTER (stages LIKE '%1%') AS reached_page,
    count(*) FILTER (regexp_matches(stages, '1.*2')) AS reached_product,
    count(*) FILTER (regexp_matches(stages, '1.*2.*3')) AS reached_cart,
    count(*) FILTER (regexp_matches(stages, '1.*2.*3.*4')) AS reached_purchase
FROM paths
GROUP BY 1
