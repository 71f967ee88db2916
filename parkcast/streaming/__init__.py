"""Structured Streaming jobs over arriving readings, requests and export files."""
