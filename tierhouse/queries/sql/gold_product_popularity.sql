SELECT
    if(product_id = '', 'unknown', product_id) AS product_id,
    count(*) FILTER (event_name = 'product_view') AS product_views,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM @silver_fct_events
GROUP BY 1
