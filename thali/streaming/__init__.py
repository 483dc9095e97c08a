"""Structured Streaming jobs that maintain order history and figures from landed order files."""
