"""Structured Streaming jobs that keep the landed tables' derived stores current."""
