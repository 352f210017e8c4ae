"""cirrus: weather observation and forecast analytics on Apache Spark.

The package turns landed weather API responses into keyed event messages,
validates and upserts those messages into observation and forecast tables
(batch or Structured Streaming), and runs analyses over the stored tables:
temperature trends, condition patterns, forecast accuracy, regional
comparisons, correlations, data quality and report exports.

Layout:
    functions/  column-level helpers (dictionaries, exact rounding, time)
    sources/    readers for the stored tables and landed documents, sinks
    operators/  DataFrame -> DataFrame analyses and ingest steps
    plans/      jobs that read tables by path and compose operators
    streaming/  Structured Streaming ingest and continuously kept views
"""

__all__ = ["session"]
