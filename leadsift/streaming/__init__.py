"""Incremental jobs over newly arrived files (Structured Streaming, availableNow triggers)."""
