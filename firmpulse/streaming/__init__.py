"""Structured Streaming jobs over the query-event feed."""
