"""Ready-made jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``: the archived
topics ``telemetry_messages`` and ``latency_messages``, the repair queue
``payload_repairs`` and the catalog metadata ``table_snapshots``,
``table_files`` and ``storage_objects``. Jobs that write put their tables in a
new folder under the session's shared work folder (``spark.checkpoint.dir``).
"""
