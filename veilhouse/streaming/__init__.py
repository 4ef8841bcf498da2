"""Structured Streaming jobs. All produce exactly-once results and never drop late data."""
