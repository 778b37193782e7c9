"""Streaming forms: stateful processors per key, exactly-once ingestion and stream jobs."""
