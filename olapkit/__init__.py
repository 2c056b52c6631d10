"""olapkit: analytics over server logs, storage metadata and ingested feeds on Spark.

The package is a set of plain functions that take and return DataFrames or
Columns.  Tables whose rows merge by key (keep latest, sum, collapse, merge
aggregate states) are read with merge operators; streams are ingested with
Structured Streaming and ``foreachBatch`` sinks that are idempotent per batch;
layout and lifecycle jobs (sorted partitions, compaction, data skipping,
retention, tiering, backup) work on ordinary Parquet folders.

Subpackages:

* ``functions``  - Column expressions (readable sizes, token match, date parsing, ...)
* ``operators``  - DataFrame -> DataFrame building blocks (merge policies, lookups,
  quantiles, sketches, graph walks)
* ``sources``    - declared schemas and readers for files, documents and databases
* ``plans``      - reports and batch jobs over the query log, storage tables and feeds
* ``streaming``  - stream ingestion, materialized-view rollups and replay
"""

__version__ = "0.1.0"
