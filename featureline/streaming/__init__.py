"""Structured Streaming jobs: the feature pipeline and its monitors."""
