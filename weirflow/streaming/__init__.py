"""Structured Streaming jobs: the collector, the loader and the accompanying monitors."""
