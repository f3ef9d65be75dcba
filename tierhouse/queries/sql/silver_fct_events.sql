SELECT * FROM @current_events(bronze_events)
