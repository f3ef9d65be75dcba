WITH landed AS @events_with_messages SELECT * FROM @current_events(landed)
