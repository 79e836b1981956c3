"""Tick scoring and analysis of subsequent price moves."""
