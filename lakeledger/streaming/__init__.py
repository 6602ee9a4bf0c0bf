"""Structured Streaming jobs: the keyed snapshot merge and streaming monitors."""
