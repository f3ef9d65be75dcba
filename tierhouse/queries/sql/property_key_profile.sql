SELECT
    event_name,
    entry.key AS property_key,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS value_type,
    count(*) AS row_count,
    min(ingest_ts) AS first_seen,
    max(ingest_ts) AS last_seen
FROM bronze_events, json_each(@object_or_null(properties)) AS entry
GROUP BY ALL
