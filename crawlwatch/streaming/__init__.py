"""Structured Streaming jobs over a folder of request files that keep arriving."""
