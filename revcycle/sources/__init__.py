"""Scans, sinks, the versioned table layout, ingestion and code-set extraction."""
