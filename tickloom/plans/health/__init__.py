"""Health monitoring for the feed and its upstream services."""
