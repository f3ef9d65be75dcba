"""Structured Streaming jobs. Each retains late data and resumes from its checkpoint on restart."""
