"""Figures that can't be added up, kept by hour and combined into days and months.

Percentiles and distinct counts of a day do not follow from those of its hours.  Each batch of a
stream therefore stores a small mergeable sketch per hour, and longer periods are read from the
sketches alone: raw rows are read once and need not be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.plans.access_logs import parse_access_lines
from olapkit.plans.streams import EVENT_KEYS, event_day, table_stream
from olapkit.session import new_job_dir, use_utc
from olapkit.sources.schemas import BINARY, LONG, STRING, TIMESTAMP, _schema
from olapkit.streaming.rollups import (DISTINCT_SKETCH, QUANTILE_SKETCH, Level, RollupCascade, SeenKeys,
                                       by_period)

LATENCY = Level(
    "latency",
    lambda rows: rows.groupBy("host", F.date_trunc("hour", "event_time").alias("hour"))
    .agg(F.count(F.lit(1)).alias("runs"),
         F.kll_sketch_agg_bigint("query_duration_ms", QUANTILE_SKETCH).alias("durations")),
    ["host", "hour"], {"runs": "sum", "durations": "quantiles"},
    _schema(("host", STRING), ("hour", TIMESTAMP), ("runs", LONG), ("durations", BINARY)))

VISITORS = Level(
    "visitors",
    lambda rows: rows.groupBy(F.date_trunc("hour", "date").alias("hour"))
    .agg(F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("ip", DISTINCT_SKETCH).alias("visitors")),
    ["hour"], {"requests": "sum", "visitors": "distinct"},
    _schema(("hour", TIMESTAMP), ("requests", LONG), ("visitors", BINARY)))


def latency_rollup(spark: SparkSession, root: str, compact_every: int | None = 50) -> RollupCascade:
    """Per node and hour: finished queries and a sketch of their durations.  Copies of a log event
    count once, also when they come in different batches."""
    seen = SeenKeys(f"{root}/_seen", ["query_id", "type"], EVENT_KEYS, locality=event_day)
    return RollupCascade(spark, root, [LATENCY], seen=seen, compact_every=compact_every,
                         prepare=lambda batch: batch.where(F.col("type") == "QueryFinish").select(
                             "query_id", "type", "host", "event_time", "query_duration_ms"))


def latency_by_period(rollup: RollupCascade) -> DataFrame:
    """Runs and approximate p50, p90 and p99 duration of each node by hour, day and month."""
    merged = by_period(rollup.partials(LATENCY.name), ["host"], LATENCY.merges)
    percentiles = [F.kll_sketch_get_quantile_bigint("durations", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)]
    return merged.select("host", "period", "period_start", "runs", *percentiles)


def visitor_rollup(spark: SparkSession, root: str, compact_every: int | None = 50) -> RollupCascade:
    """Per hour: parsed requests and a sketch of their client addresses."""
    return RollupCascade(spark, root, [VISITORS], prepare=parse_access_lines, compact_every=compact_every)


def visitors_by_period(rollup: RollupCascade) -> DataFrame:
    """Requests and approximate distinct client addresses by hour, day and month.  An address counts
    once in each period, however many of its hours it is seen in."""
    merged = by_period(rollup.partials(VISITORS.name), [], VISITORS.merges)
    return merged.select("period", "period_start", "requests",
                         F.hll_sketch_estimate("visitors").cast("double").alias("visitors"))


def run_latency_rollup_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    job = latency_rollup(spark, new_job_dir(spark, "latency_rollup_by_period"))
    job.start(table_stream(spark, data_dir, "query_log")).awaitTermination()
    return latency_by_period(job)


def run_visitor_rollup_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    job = visitor_rollup(spark, new_job_dir(spark, "visitor_rollup_by_period"))
    job.start(table_stream(spark, data_dir, "access_lines")).awaitTermination()
    return visitors_by_period(job)
