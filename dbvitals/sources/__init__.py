"""Typed sources and sinks: table scans, ingestion jobs and the findings log."""
