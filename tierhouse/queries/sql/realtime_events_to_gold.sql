WITH landed AS @events_with_messages SELECT * FROM @funnel_daily(landed)
