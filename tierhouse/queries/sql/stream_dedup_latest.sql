SELECT * FROM @silver_fct_events
