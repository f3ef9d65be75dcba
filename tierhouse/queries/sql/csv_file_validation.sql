WITH counted AS (
    SELECT
        file_id,
        dataset,
        file_name,
        header_line IS NULL AS is_missing,
        list_count(places) = 5 AS has_columns,
        count(fields) AS records,
        count(*) FILTER (len(fields) < list_max(places)) AS short,
        count(*) FILTER (len(fields) > len(names)) AS surplus
    FROM @csv_records
    GROUP BY ALL
)
SELECT
    file_id,
    dataset,
    file_name,
    CASE
        WHEN is_missing THEN 'missing'
        WHEN NOT has_columns THEN 'missing_column'
        WHEN short > 0 THEN 'short_record'
        ELSE 'ok'
    END AS status,
    records,
    CASE WHEN has_columns THEN short END AS short_records,
    CASE WHEN has_columns THEN surplus END AS surplus_records
FROM counted
