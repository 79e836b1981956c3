"""Streaming jobs replayed over recorded topics."""
