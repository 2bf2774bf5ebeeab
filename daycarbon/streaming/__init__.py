"""Structured Streaming jobs that keep the load tables current as records arrive."""
