WITH delivery AS (
    SELECT
        count(*) AS submitted,
        count(reason) AS invalid,
        min(message_id) FILTER (reason IS NOT NULL) AS first_invalid_id,
        first(reason ORDER BY message_id, reason) FILTER (reason IS NOT NULL) AS first_reason,
        (SELECT count(*) FROM bronze_events) AS rows_before
    FROM @routed_messages
    WHERE reason IS NOT NULL OR self_stamped
)
SELECT 1 AS attempt, 'failed' AS status, * EXCLUDE (rows_before), rows_before AS rows_after
FROM delivery
WHERE invalid > 0
UNION ALL
SELECT
    if(invalid > 0, 2, 1), 'ok', submitted - invalid, 0, NULL, NULL,
    rows_before + submitted - invalid
FROM delivery
