"""Structured Streaming jobs over the page-hit feed."""
