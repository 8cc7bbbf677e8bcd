"""Structured Streaming jobs for delivery messages and for feed files as they arrive."""
