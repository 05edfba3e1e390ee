"""Structured Streaming jobs, source-agnostic transformations, and replay of stored tables."""
