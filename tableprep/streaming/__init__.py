"""Structured Streaming jobs over the layoff report feed and the member change log."""
