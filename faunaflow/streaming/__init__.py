"""Structured Streaming jobs: the warehouse load, live marts and monitors."""
