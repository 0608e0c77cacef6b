"""Continuous versions of the telemetry jobs built on Structured Streaming."""
