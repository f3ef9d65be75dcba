SELECT message_id, event.* REPLACE (recovered AS event_ts)
FROM (SELECT *, @timestamp_or_null(event_text) AS recovered FROM @routed_messages)
WHERE reason = 'bad_event_ts'
    AND recovered IS NOT NULL
    AND event.event_name IS NOT NULL
    AND has_fit_stamp
