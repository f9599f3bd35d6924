"""Structured Streaming jobs that incrementally update derived tables."""
