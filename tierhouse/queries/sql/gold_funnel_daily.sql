SELECT * FROM @funnel_daily(bronze_events)
