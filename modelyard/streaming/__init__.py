"""Structured Streaming jobs over located posts."""
