SELECT order_id, o.customer_id, order_ts, valid_from, email, country_code
FROM @silver_fct_orders AS o
LEFT JOIN @customer_history AS c
    ON c.customer_id = nullif(o.customer_id, 0)
    AND valid_from <= order_ts
    AND (is_current OR order_ts < valid_to)
