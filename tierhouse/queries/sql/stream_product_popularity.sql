SELECT * FROM @gold_product_popularity
