"""Data sources and sinks: tables, topics, message formats and the score store."""
