"""Telemetry lakehouse jobs for AI applications, built on Spark.

The package ingests JSON telemetry messages (batch or Structured Streaming),
routes malformed messages to a dead-letter store, appends valid events to a
time-partitioned table, and computes governed metrics, dashboard reports and
table-maintenance plans over those tables.

Layout:
    schemas      -- event, flat-event, envelope and metadata schemas
    session      -- session builder and the shared work folder
    sources/     -- message archives, message streams, catalog metadata
    functions/   -- column expressions (event time, keys, JSON checks, quantiles)
    operators/   -- DataFrame -> DataFrame jobs
    streaming/   -- Structured Streaming ingest, router, dedup, windowed metrics
    plans/       -- ready-made jobs of (spark, data_dir) over the stored tables
"""

__version__ = "0.1.0"
