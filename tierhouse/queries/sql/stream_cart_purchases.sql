WITH landed AS @stream_events_landing,
steps AS (FROM @with_properties(landed) WHERE session_id <> '' AND product_id <> '')
SELECT DISTINCT session_id, product_id, c.event_id AS cart_event_id, p.event_id AS purchase_event_id
FROM steps AS c
JOIN steps AS p USING (session_id, product_id)
WHERE c.event_name = 'add_to_cart'
    AND p.event_name = 'purchase'
    AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 60 MINUTE
