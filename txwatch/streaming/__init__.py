"""Structured Streaming queries of the monitor and their sinks."""
