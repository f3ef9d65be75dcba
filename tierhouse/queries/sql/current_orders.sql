SELECT
    id AS order_id,
    coalesce(@id_or_null(customer_id), 0) AS customer_id,
    coalesce(@amount_or_null(order_total), 0) AS order_total,
    @timestamp_or_null(order_ts) AS order_ts,
    trim(currency, ' ') AS currency
FROM (
    SELECT *
    FROM (SELECT *, coalesce(@id_or_null(order_id), 0) AS id FROM $input)
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY (loaded_at, order_id, customer_id, order_total, order_ts, currency) DESC
    ) = 1
)
