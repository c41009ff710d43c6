"""Structured Streaming jobs over arriving corpus lines, records and cell writes."""
