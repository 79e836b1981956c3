"""Wait times until the next higher and lower price."""
