"""tempora: demand and grid-load forecasting analytics as Spark DataFrame jobs.

The package works on many keyed daily (or hourly) series at once.  Every
operator is a function from DataFrames to a DataFrame so that Catalyst can
plan the whole job; the few numerical kernels that Spark has no built-in for
(model fits) run inside grouped Pandas UDFs, one series per group.

Layout:
    sources    readers and parsers for the raw landed tables and streams
    functions  Column builders: dates, buckets, metrics, JSON helpers
    operators  DataFrame -> DataFrame operators (features, rollups, drift, ...)
    models     per-series and pooled forecasting models
    streaming  Structured Streaming jobs (ingest, rollups, load monitors)
    plans      end-to-end jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"
