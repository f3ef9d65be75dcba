SELECT
    * EXCLUDE (parsed, amount),
    parsed IS NOT NULL AS is_object,
    coalesce(parsed ->> 'product_id', '') AS product_id,
    coalesce(parsed ->> 'page', '') AS page_path,
    coalesce(@amount_or_null(amount), 0) AS revenue
FROM (SELECT *, @object_or_null(properties) AS parsed, parsed ->> 'revenue' AS amount FROM $input)
