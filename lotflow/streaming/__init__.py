"""Structured Streaming ingest of sensor, GPS webhook and tracker telemetry."""
