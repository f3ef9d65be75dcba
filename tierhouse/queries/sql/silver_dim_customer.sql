SELECT * FROM @current_customers(customers_raw)
