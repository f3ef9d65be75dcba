"""Models trained on the silver tables. Each takes a cutoff and trains only on earlier data."""
