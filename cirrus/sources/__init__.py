"""Readers for the stored tables and landed documents, and result sinks."""
