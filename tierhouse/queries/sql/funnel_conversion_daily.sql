SELECT
    event_date,
    coalesce(max(sessions) FILTER (event_name = 'page_view'), 0) AS page_sessions,
    coalesce(max(sessions) FILTER (event_name = 'product_view'), 0) AS product_sessions,
    coalesce(max(sessions) FILTER (event_name = 'add_to_cart'), 0) AS cart_sessions,
    coalesce(max(sessions) FILTER (event_name = 'purchase'), 0) AS purchase_sessions,
    cart_sessions / nullif(product_sessions, 0) AS cart_rate,
    purchase_sessions / nullif(cart_sessions, 0) AS purchase_rate
FROM @gold_funnel_daily
GROUP BY event_date
