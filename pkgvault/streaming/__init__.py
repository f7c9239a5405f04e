"""Structured Streaming jobs that keep results current as inputs arrive."""
