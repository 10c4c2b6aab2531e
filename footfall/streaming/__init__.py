"""Structured Streaming loaders and running totals for the count feeds."""
