SELECT * FROM @gold_product_popularity ORDER BY product_views DESC, product_id LIMIT 20
