WITH counted AS (SELECT properties, count(*) AS row_count FROM bronze_events GROUP BY 1)
SELECT properties, is_object, product_id, page_path, revenue, row_count
FROM @with_properties(counted)
