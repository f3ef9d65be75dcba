WITH reloaded AS @delivered_orders SELECT * FROM @sales_daily(reloaded)
