SELECT
    dataset,
    file_id::VARCHAR AS load_id,
    file_name,
    delivered_at AS loaded_at,
    [
        regexp_replace(fields[place], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        FOR place IN places
    ] AS v
FROM @csv_records
WHERE fields IS NOT NULL
    AND file_id IN (SELECT file_id FROM @csv_file_validation WHERE status = 'ok')
