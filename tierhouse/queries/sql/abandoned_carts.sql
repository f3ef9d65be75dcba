WITH steps AS (FROM @session_steps WHERE product_id <> ''),
added AS (
    SELECT
        session_id,
        product_id,
        last(user_id ORDER BY step) AS user_id,
        count(*) AS cart_adds,
        max(event_ts) AS last_added_at
    FROM steps
    WHERE event_name = 'add_to_cart'
    GROUP BY 1, 2
)
SELECT *
FROM added
WHERE NOT EXISTS (
    FROM steps
    WHERE event_name = 'purchase'
        AND session_id = added.session_id
        AND product_id = added.product_id
        AND event_ts >= last_added_at
)
