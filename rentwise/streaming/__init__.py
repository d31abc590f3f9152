"""Structured Streaming jobs over a landing folder of monthly listing files."""
