SELECT * FROM @gold_sales_daily
