SELECT * FROM bronze_events UNION ALL BY NAME SELECT * FROM @stream_events_landing
