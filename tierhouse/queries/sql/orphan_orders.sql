SELECT order_id, customer_id, order_ts, if(customer_id = 0, 'zero_id', 'unknown_customer') AS reason
FROM @silver_fct_orders
WHERE customer_id = 0 OR customer_id NOT IN (SELECT customer_id FROM @silver_dim_customer)
