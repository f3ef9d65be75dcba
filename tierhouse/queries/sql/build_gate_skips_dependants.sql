WITH gate AS (SELECT count(*) > count(user_id) AS is_closed FROM @silver_fct_events)
SELECT
    table_name,
    CASE
        WHEN NOT (SELECT is_closed FROM gate) THEN run.status
        WHEN table_name = 'silver.fct_events' THEN 'failed'
        WHEN table_name IN ('gold.mart_funnel_daily', 'gold.mart_product_popularity') THEN 'skipped'
        ELSE run.status
    END AS status,
    rows_then AS rows_before,
    if(
        (SELECT is_closed FROM gate)
            AND table_name IN ('gold.mart_funnel_daily', 'gold.mart_product_popularity'),
        rows_then,
        rows_now
    ) AS rows_after
FROM @table_sizes
JOIN @scheduled_refresh AS run USING (table_name)
