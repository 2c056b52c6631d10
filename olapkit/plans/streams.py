"""Streaming jobs over the stored tables: view rollups, query-log counters
and order replication.  Each ``run_*`` entry streams a stored table (as a
file stream) to completion into fresh targets and returns the merged read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.session import new_job_dir, use_utc
from olapkit.sources import schemas
from olapkit.sources.schemas import DATE, INT, LONG, STRING, TIMESTAMP, _schema
from olapkit.streaming.cdc import CdcMirror
from olapkit.streaming.rollups import Level, RollupCascade, SeenKeys
from olapkit.streaming.topics import BATCH_BYTES, stored_table_stream

STATE = [f.name for f in schemas.ORDER_STATE.fields]


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table's files as a stream.  A micro-batch takes files up to ``BATCH_BYTES``: each batch
    costs some seconds whatever it holds, so their number has to follow the data, not the files."""
    return stored_table_stream(spark, data_dir, name, schemas.TABLES[name], max_files_per_trigger, BATCH_BYTES)


# ---------------------------------------------------------------------------
# Page views: monthly partial sums, yearly sums from each batch's monthly delta

MONTHLY = Level(
    "monthly",
    lambda rows: rows.groupBy("domain_name", F.trunc("event_time", "month").alias("month"))
    .agg(F.sum("count_views").alias("sum_count_views")),
    ["domain_name", "month"], {"sum_count_views": "sum"},
    _schema(("domain_name", STRING), ("month", DATE), ("sum_count_views", LONG)))

YEARLY = Level(
    "yearly",
    lambda monthly: monthly.groupBy("domain_name", F.year("month").alias("year"))
    .agg(F.sum("sum_count_views").alias("sum_count_views")),
    ["domain_name", "year"], {"sum_count_views": "sum"},
    _schema(("domain_name", STRING), ("year", INT), ("sum_count_views", LONG)))


def views_cascade(spark: SparkSession, root: str) -> RollupCascade:
    """Hourly inserts -> monthly partials -> yearly partials; no raw rows kept."""
    return RollupCascade(spark, root, [MONTHLY, YEARLY])


def run_rollup_views_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cascade = views_cascade(spark, new_job_dir(spark, "rollup_views_cascade"))
    cascade.start(table_stream(spark, data_dir, "hourly_views")).awaitTermination()
    return cascade.read("yearly")


# ---------------------------------------------------------------------------
# Query log counters: copies of an event count once across batches

EVENT_KEYS = _schema(("query_id", STRING), ("type", STRING))


def event_day() -> F.Column:
    """Copies of an event share its time; a batch covers few days."""
    return F.unix_date(F.to_date("event_time"))

HOURLY_LOAD = Level(
    "hourly_load",
    lambda rows: rows.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "query_kind")
    .agg(F.count(F.lit(1)).alias("queries"),
         F.sum("query_duration_ms").alias("total_duration_ms"),
         F.max("memory_usage").alias("max_memory")),
    ["hour", "query_kind"],
    {"queries": "sum", "total_duration_ms": "sum", "max_memory": "max"},
    _schema(("hour", TIMESTAMP), ("query_kind", STRING), ("queries", LONG),
            ("total_duration_ms", LONG), ("max_memory", LONG)))

HOURLY_ERRORS = Level(
    "hourly_errors",
    lambda rows: rows.groupBy(F.date_trunc("hour", "event_time").alias("hour"),
                              "exception_code")
    .agg(F.count(F.lit(1)).alias("error_count")),
    ["hour", "exception_code"], {"error_count": "sum"},
    _schema(("hour", TIMESTAMP), ("exception_code", INT), ("error_count", LONG)))


def query_load_rollup(spark: SparkSession, root: str) -> RollupCascade:
    """Per hour and kind: finished queries, total duration and peak memory."""
    return RollupCascade(
        spark, root, [HOURLY_LOAD], seen=SeenKeys(f"{root}/_seen", ["query_id", "type"],
                                                  EVENT_KEYS, locality=event_day),
        prepare=lambda b: b.where(F.col("type") == "QueryFinish")
        .select("query_id", "type", "event_time", "query_kind", "query_duration_ms",
                "memory_usage"))


def error_counts(spark: SparkSession, root: str) -> RollupCascade:
    """Per hour and error code: failed queries."""
    return RollupCascade(
        spark, root, [HOURLY_ERRORS], seen=SeenKeys(f"{root}/_seen", ["query_id", "type"],
                                                    EVENT_KEYS, locality=event_day),
        prepare=lambda b: b.where(F.col("exception") != "")
        .select("query_id", "type", "event_time", "exception_code"))


def run_stream_query_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    job = query_load_rollup(spark, new_job_dir(spark, "stream_query_load_rollup"))
    job.start(table_stream(spark, data_dir, "query_log")).awaitTermination()
    return job.read("hourly_load")


def run_stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    job = error_counts(spark, new_job_dir(spark, "stream_error_counts"))
    job.start(table_stream(spark, data_dir, "query_log")).awaitTermination()
    return job.read("hourly_errors")


# ---------------------------------------------------------------------------
# Order replication from the change feed


def orders_mirror(spark: SparkSession, root: str, compact_every: int | None = 50) -> CdcMirror:
    """The orders mirror; every ``compact_every`` batches the change store
    keeps only the latest change per order for the batches before."""
    return CdcMirror(spark, root, schemas.ORDER_CHANGES, key="order_id", position="lsn",
                     op="op", delete_ops=("d",), columns=STATE, compact_every=compact_every)


def run_replicate_orders_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    job = orders_mirror(spark, new_job_dir(spark, "replicate_orders_cdc"))
    job.start(table_stream(spark, data_dir, "order_changes")).awaitTermination()
    return job.mirror()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the drained results.

STREAM_QUERY_LOAD_ROLLUP_SQL = """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour, query_kind, COUNT(*) AS queries,
       CAST(SUM(query_duration_ms) AS BIGINT) AS total_duration_ms, MAX(memory_usage) AS max_memory
FROM (SELECT * FROM query_log WHERE type = 'QueryFinish'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY query_id, type) = 1)
GROUP BY ALL
"""

STREAM_ERROR_COUNTS_SQL = """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour, exception_code,
       COUNT(*) AS error_count
FROM (SELECT * FROM query_log WHERE exception <> ''
      QUALIFY ROW_NUMBER() OVER (PARTITION BY query_id, type) = 1)
GROUP BY ALL
"""
