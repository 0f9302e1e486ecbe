"""Structured Streaming jobs over deliveries of raw rows."""
