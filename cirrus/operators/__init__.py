"""DataFrame -> DataFrame operators: analyses, event derivation and ingest steps."""
