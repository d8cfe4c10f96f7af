"""Structured Streaming jobs that apply the batch rules to readings as they arrive."""
