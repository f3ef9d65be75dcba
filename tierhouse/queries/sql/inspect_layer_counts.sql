SELECT count(*) AS bronze_events, count(DISTINCT event_id) AS silver_events FROM bronze_events
