"""Training, persistence and inference for Spark MLlib models."""
