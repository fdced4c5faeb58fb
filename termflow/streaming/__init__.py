"""Structured Streaming jobs: windowed counts, running state, topic publishing."""
