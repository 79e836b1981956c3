"""End-to-end jobs and named queries, grouped by domain."""
