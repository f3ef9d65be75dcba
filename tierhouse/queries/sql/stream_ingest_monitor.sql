SELECT
    to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start,
    count(*) AS messages,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND event.event_ts < received_at - INTERVAL 5 MINUTE) AS late,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM @routed_messages
GROUP BY 1
