"""Structured Streaming jobs: clean-event append, status upserts, hourly KPIs, sessions."""
