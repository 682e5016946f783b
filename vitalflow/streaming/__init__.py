"""Structured Streaming jobs: the daily rollup and request answering as streams."""
