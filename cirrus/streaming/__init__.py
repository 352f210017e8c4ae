"""Structured Streaming ingest of the message log and the views it keeps current."""
