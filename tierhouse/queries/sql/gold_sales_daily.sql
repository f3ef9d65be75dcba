SELECT * FROM @sales_daily(orders_raw)
