WITH facts AS @silver_fct_events
SELECT
    p.event_id, p.user_id, p.product_id, p.event_ts,
    v.event_id AS view_event_id,
    v.event_ts AS view_ts,
    (epoch_us(p.event_ts) - epoch_us(v.event_ts)) // 1000 AS lag_ms
FROM (FROM facts WHERE event_name = 'purchase') AS p
LEFT JOIN (FROM facts WHERE event_name = 'product_view' AND user_id <> '' AND product_id <> '') AS v
    ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.event_ts <= p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_ts DESC, v.event_id DESC) = 1
