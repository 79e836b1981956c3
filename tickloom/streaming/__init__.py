"""Structured Streaming jobs whose results don't depend on micro-batch boundaries or restarts."""
