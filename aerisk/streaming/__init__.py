"""Structured Streaming jobs: event scoring, incremental loading and publishing."""
