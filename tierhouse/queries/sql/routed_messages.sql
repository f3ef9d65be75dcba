WITH sent AS (
    SELECT
        *,
        @object_or_null(body) AS fields,
        fields ->> 'event_ts' AS event_text,
        fields ->> 'ingest_ts' AS ingest_text
    FROM event_messages
),
timed AS (
    SELECT
        *,
        @event_time_or_null(event_text) AS happened,
        @event_time_or_null(ingest_text) AS stamped
    FROM sent
)
SELECT
    message_id,
    received_at,
    body,
    CASE
        WHEN fields IS NULL THEN 'bad_json'
        WHEN NOT regexp_full_match(
            coalesce(fields ->> 'event_id', ''), '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'
        ) THEN 'bad_event_id'
        WHEN happened IS NULL THEN 'bad_event_ts'
        WHEN (fields ->> 'event_name') IS NULL THEN 'no_event_name'
        WHEN ingest_text IS NOT NULL AND stamped IS NULL THEN 'bad_ingest_ts'
    END AS reason,
    event_text,
    ingest_text IS NULL OR stamped IS NOT NULL AS has_fit_stamp,
    ingest_text IS NOT NULL AND (fields ->> 'ingest_source') IS NOT NULL AS self_stamped,
    {
        event_id: lower(fields ->> 'event_id'),
        event_ts: happened,
        event_name: fields ->> 'event_name',
        user_id: fields ->> 'user_id',
        session_id: fields ->> 'session_id',
        properties: coalesce(fields ->> 'properties', ''),
        ingest_ts: coalesce(stamped, date_trunc('second', received_at)),
        ingest_source: coalesce(fields ->> 'ingest_source', 'nifi_http'),
        _raw: fields ->> '_raw'
    } AS event
FROM timed
