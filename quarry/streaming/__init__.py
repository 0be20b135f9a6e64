"""Structured Streaming jobs over the line feed and their idempotent sinks."""
