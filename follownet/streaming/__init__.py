"""Structured Streaming jobs over arriving edge files and follow events."""
