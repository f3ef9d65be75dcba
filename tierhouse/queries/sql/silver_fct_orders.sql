SELECT * FROM @current_orders(orders_raw)
