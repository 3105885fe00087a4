"""Structured Streaming jobs: vendor price files loaded as they land."""
