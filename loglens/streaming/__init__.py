"""Structured Streaming jobs. Each ``start_*`` function returns the query it started."""
