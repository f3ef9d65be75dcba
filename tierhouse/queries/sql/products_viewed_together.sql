WITH viewed AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM @session_steps
    WHERE event_name = 'product_view' AND product_id <> ''
    GROUP BY 1, 2
)
SELECT
    a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
        AS pair_rank,
    b.product_id AS other_product_id,
    count(*) AS sessions,
    count(*) / a.audience AS confidence
FROM viewed AS a
JOIN viewed AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.audience
QUALIFY pair_rank <= 5
