SELECT * FROM @gold_funnel_daily ORDER BY event_date DESC, event_name LIMIT 20
