SELECT
    event_date,
    (row_number() OVER (
        PARTITION BY event_date ORDER BY purchases DESC, product_views DESC, product_id
    ))::INT AS sales_rank,
    * EXCLUDE (event_date)
FROM (
    SELECT
        @utc_day(event_ts) AS event_date,
        product_id,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
        count(*) FILTER (event_name = 'product_view') AS product_views,
        sum(revenue) FILTER (event_name = 'purchase') AS revenue
    FROM @silver_fct_events
    WHERE product_id <> ''
    GROUP BY 1, 2
)
WHERE purchases > 0
QUALIFY sales_rank <= 5
