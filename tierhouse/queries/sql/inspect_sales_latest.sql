SELECT * FROM @gold_sales_daily ORDER BY order_date DESC NULLS LAST, currency LIMIT 20
