"""Structured Streaming pipelines over the monthly update lines."""
