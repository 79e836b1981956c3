"""Tick ingestion: extraction, validation and archive maintenance."""
