"""Workload reports over the query log.

Each report takes the raw ``query_log`` DataFrame.  Rows equal in
``(query_id, type)`` are copies of one event; every report filters first
(filters reach the Parquet scan), projects the few columns it needs, and only
then removes copies, so the de-duplicating shuffle carries narrow rows.
Time windows are arguments (``as_of``), never the wall clock.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.functions.collections import map_value
from olapkit.functions.text import collapse_whitespace, fold_case
from olapkit.functions.time import time_bucket
from olapkit.operators.aggregates import BAR_GLYPHS, exact_quantiles, sparkbars, top_k_distinct
from olapkit.plans.common import (END_TYPES, EVENT_KEY, as_utc, day, events, read_log, ts)
from olapkit.plans.sqltext import (AS_OF, event_once, interpolated_sql, profile_event,
                                   readable_quantity_sql, readable_size_sql)

# ProfileEvents counters read by the reports.
CPU_TIME = "OSCPUVirtualTimeMicroseconds"
CPU_WAIT = "OSCPUWaitMicroseconds"
USER_TIME = "UserTimeMicroseconds"
SYSTEM_TIME = "SystemTimeMicroseconds"
SELECTED_MARKS = "SelectedMarks"
SELECTED_ROWS = "SelectedRows"
CACHE_BYTES = "CachedReadBufferReadFromCacheBytes"
SOURCE_BYTES = "CachedReadBufferReadFromSourceBytes"

# The statement kinds counted by the hourly kind report, in column order.
QUERY_KINDS = ["Insert", "AsyncInsertFlush", "Select", "KillQuery", "System", "Create",
               "Show", "Drop", "Backup", "Alter", "Describe", "Delete", "Explain"]


def _snake(name: str) -> str:
    out = ""
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0:
            out += "_"
        out += ch.lower()
    return out


def _ms_text(col: str) -> F.Column:
    return F.concat(F.col(col).cast("string"), F.lit(" ms"))


# ---------------------------------------------------------------------------
# Hourly load with totals


# ---------------------------------------------------------------------------
# Latency trend per fingerprint


def report_latency_trend(query_log: DataFrame, as_of: datetime | None = None,
                         excluded_users: Sequence[str] = ("monitoring-internal",
                                                          "operator-internal"),
                         days_back: int = 2, bucket_seconds: int = 600,
                         min_median_ms: float = 5, k: int = 100,
                         bar_width: int = 100) -> DataFrame:
    """Per fingerprint over the recent days: total count, median of its
    10-minute p90 latencies, and bar charts of p90 and count over time.

    Level 1 groups by fingerprint and epoch-aligned bucket (count and
    nearest-rank p90); level 2 groups by fingerprint.  Keeps fingerprints whose
    median p90 exceeds ``min_median_ms`` and returns the ``k`` largest counts.
    """
    as_of = as_utc(as_of)
    since = as_of.date() - timedelta(days=days_back)
    kept = query_log.where((F.col("event_date") >= day(since))
                           & ~F.col("user").isin(list(excluded_users)))
    base = events(kept, ["normalized_query_hash", "event_time", "query_duration_ms", "query"])
    bucketed = base.withColumn("b", F.unix_seconds(time_bucket("event_time", bucket_seconds)))
    # Per (fingerprint, bucket): the nearest-rank p90 aggregate keeps a count
    # per distinct duration, bounded by the durations seen in one bucket.
    level1 = bucketed.groupBy("normalized_query_hash", "b").agg(
        F.count(F.lit(1)).alias("c"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY query_duration_ms)")
        .cast("double").alias("q"))
    # Per fingerprint: at most one row per bucket of the report's window.
    per_hash = level1.groupBy("normalized_query_hash").agg(
        F.sum("c").alias("cnt"), F.percentile("q", 0.5).alias("median_q"))
    top = (per_hash.where(F.col("median_q") > min_median_ms)
           .orderBy(F.desc("cnt"), F.asc("normalized_query_hash")).limit(k))
    # Bars and sample texts only for the k fingerprints reported.
    chosen = level1.join(top.select("normalized_query_hash"), "normalized_query_hash")
    bars = sparkbars(chosen, ["normalized_query_hash"], "b", {"bar_q": "q", "bar_c": "c"},
                     bar_width)
    sample = (bucketed.join(top.select("normalized_query_hash"), "normalized_query_hash")
              .groupBy("normalized_query_hash").agg(F.min("query").alias("_q")))
    return (top.join(bars, "normalized_query_hash").join(sample, "normalized_query_hash")
            .select("normalized_query_hash", F.col("cnt").cast("bigint").alias("cnt"),
                    "median_q", "bar_q", "bar_c",
                    F.substring(collapse_whitespace("_q"), 1, 100).alias("sample_query"))
            .orderBy(F.desc("cnt"), "normalized_query_hash"))


def run_report_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_latency_trend(read_log(spark, data_dir))


def latency_trend_by_table(query_log: DataFrame, as_of: datetime | None = None,
                           excluded_users: Sequence[str] = ("monitoring-internal", "operator-internal"),
                           days_back: int = 2) -> DataFrame:
    """Per table and hour of the recent days: queries that name it and their p90 latency, with one bar
    a table that shows the p90 of each hour from its first to its last."""
    kept = query_log.where((F.col("event_date") >= day(as_utc(as_of).date() - timedelta(days=days_back)))
                           & ~F.col("user").isin(list(excluded_users)))
    named = events(kept, ["tables", "event_time", "query_duration_ms"]).select(
        F.explode(F.array_distinct("tables")).alias("table"), F.date_trunc("hour", "event_time").alias("hour"),
        "query_duration_ms").where(F.col("table").isNotNull())
    hourly = exact_quantiles(named, ["table", "hour"], "query_duration_ms", [0.9], "nearest", ["p90_ms"], "query_count")
    # One entry an hour of the report's few days.
    bars = hourly.groupBy("table").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "p90_ms"))).alias("by_hour"),
        F.min("hour").alias("lo"), F.max("hour").alias("hi"), F.max("p90_ms").alias("top"))

    def glyph(hour: F.Column) -> F.Column:
        p90 = F.try_element_at("by_hour", hour)
        level = F.ceil(8 * p90 / F.col("top")).cast("int")
        return F.when(p90 > 0, F.substring(F.lit(BAR_GLYPHS), level, 1)).otherwise(" ")

    hours = F.sequence("lo", "hi", F.expr("interval 1 hour"))
    bars = bars.select("table", F.array_join(F.transform(hours, glyph), "").alias("trend"))
    return hourly.join(bars, "table").select("table", "hour", "query_count", "p90_ms", "trend")


def run_latency_trend_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_trend_by_table(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Statement kinds per hour


def report_query_kinds(query_log: DataFrame, as_of: datetime | None = None,
                       kinds: Sequence[str] = QUERY_KINDS) -> DataFrame:
    """Hourly counts of each statement kind over the day before ``as_of``.

    Rows of every type count; kinds outside the list are counted nowhere but
    still make their hour appear.
    """
    as_of = as_utc(as_of)
    kept = query_log.where(F.col("event_time").between(ts(as_of - timedelta(days=1)),
                                                       ts(as_of)))
    base = events(kept, ["event_time", "query_kind"])
    return (base.groupBy(F.date_trunc("hour", "event_time").alias("ts"))
            .agg(*[F.count_if(F.col("query_kind") == k).alias(f"n_{_snake(k)}")
                   for k in kinds])
            .orderBy("ts"))


def run_report_query_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_query_kinds(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Memory per fingerprint, text and user


def report_memory_by_fingerprint(query_log: DataFrame, as_of: datetime | None = None,
                                 excluded_user: str = "monitoring-internal") -> DataFrame:
    """Count and summed memory of finished selects over the last day per
    (fingerprint, exact query text, user), largest memory first."""
    as_of = as_utc(as_of)
    kept = query_log.where((F.col("event_time") >= ts(as_of - timedelta(days=1)))
                           & (F.col("query_kind") == "Select")
                           & (F.col("type") == "QueryFinish")
                           & (F.col("user") != excluded_user))
    base = events(kept, ["normalized_query_hash", "query", "user", "memory_usage"])
    return (base.groupBy("normalized_query_hash", "query", "user")
            .agg(F.count(F.lit(1)).alias("nb_query"), F.sum("memory_usage").alias("memory"))
            .orderBy(F.desc("memory"), "normalized_query_hash", "query", "user"))


def run_report_memory_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_memory_by_fingerprint(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Top memory consumers


# ---------------------------------------------------------------------------
# Latest scans of given table lists / touching given tables


def _latest(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` latest events by initial start time (copies once, ties by
    query_id), found without shuffling every kept row."""
    order = [F.col("initial_query_start_time").desc_nulls_last(), F.asc("query_id"),
             F.asc("type")]
    return top_k_distinct(df, EVENT_KEY, order, k).orderBy(*order)


# ---------------------------------------------------------------------------
# Every run of one fingerprint


def most_frequent_fingerprint(query_log: DataFrame) -> DataFrame:
    """One row: the fingerprint with the most finished runs, ties to the smallest."""
    finished = events(query_log.where(F.col("type") == "QueryFinish"),
                      ["normalized_query_hash"])
    return (finished.groupBy("normalized_query_hash").count()
            .orderBy(F.desc("count"), "normalized_query_hash").limit(1)
            .select("normalized_query_hash"))


# ---------------------------------------------------------------------------
# Selects matching a pattern, per table list


def _array_text(col: str) -> F.Column:
    return F.concat(F.lit("["), F.array_join(
        F.transform(F.col(col), lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ","),
        F.lit("]"))


def report_pattern_by_tables(query_log: DataFrame, pattern: str = "%final%",
                             on_day: date = date(2026, 10, 14), k: int = 1000) -> DataFrame:
    """One day's finished selects whose text matches a case-insensitive LIKE
    pattern, counted per table list (order and repeats matter), top ``k``."""
    kept = query_log.where((F.col("event_date") == day(on_day))
                           & (F.col("type") == "QueryFinish")
                           & (F.col("query_kind") == "Select")
                           & F.like(fold_case("query"), fold_case(F.lit(pattern))))
    base = events(kept, ["tables"])
    return (base.groupBy("tables").agg(F.count(F.lit(1)).alias("query_count"))
            .orderBy(F.desc("query_count"), _array_text("tables")).limit(k))


def run_report_pattern_by_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_pattern_by_tables(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Insert sizes of one statement


def busiest_recent_insert(query_log: DataFrame, as_of: datetime | None = None,
                          hours: float = 5) -> DataFrame:
    """One row: a query_id of the insert statement run most often in the last
    ``hours`` (ties: smallest text, then smallest query_id)."""
    as_of = as_utc(as_of)
    recent = query_log.where((F.col("event_time") > ts(as_of - timedelta(hours=hours)))
                             & (F.col("query_kind") == "Insert")
                             & (F.col("type") == "QueryFinish"))
    per_text = recent.groupBy("query").agg(F.count_distinct("query_id").alias("runs"),
                                           F.min("query_id").alias("query_id"))
    return per_text.orderBy(F.desc("runs"), "query", "query_id").limit(1).select("query_id")


def report_insert_sizes(query_log: DataFrame, query_id: str | None = None,
                        as_of: datetime | None = None) -> DataFrame:
    """For the statement text behind ``query_id`` (seen in the 5 hours before
    ``as_of``): hourly runs, failures and mean rows written per successful
    insert over the last 10 hours."""
    as_of = as_utc(as_of)
    probe = query_log.where(F.col("event_time") > ts(as_of - timedelta(hours=5)))
    if query_id is None:
        ids = busiest_recent_insert(query_log, as_of)
    else:
        ids = query_log.sparkSession.createDataFrame([(query_id,)], "query_id string")
    statement = (probe.join(F.broadcast(ids), "query_id").select("query").limit(1))
    kept = query_log.where(F.col("event_time") > ts(as_of - timedelta(hours=10)))
    # The statement side holds one row; broadcasting it is bounded.  Texts end
    # here: only the statement's own runs are made distinct.
    base = events(kept.join(F.broadcast(statement), "query"),
                  ["event_time", "exception", "written_rows"])
    ok_insert = (F.col("type") == "QueryFinish") & (F.col("exception") == "")
    return (base.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.count_if(F.col("exception") != "").alias("failed_queries"),
                 F.avg(F.when(ok_insert, F.coalesce(F.col("written_rows"), F.lit(0))))
                 .alias("avg_rows_per_insert"))
            .orderBy("hour"))


def run_report_insert_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_insert_sizes(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Errors per hour and code


def report_errors(query_log: DataFrame, as_of: datetime | None = None,
                  hours: int = 48) -> DataFrame:
    """Failed queries per hour and error code over the last ``hours``."""
    as_of = as_utc(as_of)
    kept = query_log.where((F.col("event_time") > ts(as_of - timedelta(hours=hours)))
                           & (F.col("exception") != ""))
    base = events(kept, ["event_time", "exception_code"])
    return (base.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "exception_code")
            .agg(F.count(F.lit(1)).alias("error_count"))
            .orderBy("hour", "exception_code"))


def run_report_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_errors(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Settings and projections used


AUDIT_PREFIX = "select count() from web.page_hits"


def report_query_audit(query_log: DataFrame, query_id: str | None = None,
                       prefix: str | None = None) -> DataFrame:
    """Settings and projections of finished queries chosen by ``query_id`` or
    by a case-insensitive text prefix; without either, by ``AUDIT_PREFIX``."""
    if query_id is None and prefix is None:
        prefix = AUDIT_PREFIX
    cond = F.lit(False)
    if query_id is not None:
        cond = cond | (F.col("query_id") == query_id)
    if prefix is not None:
        cond = cond | fold_case("query").startswith(fold_case(F.lit(prefix)))
    kept = query_log.where((F.col("type") == "QueryFinish") & cond)
    base = events(kept, ["host", "event_time", "query", "projections", "Settings"])
    return (base.select("query_id", "host", "event_time", "query", "projections",
                        F.col("Settings").alias("settings"))
            .orderBy("event_time", "query_id"))


def run_report_query_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_query_audit(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Usage per table, per user; cache efficiency; insert habits


def table_usage_report(query_log: DataFrame) -> DataFrame:
    """Per table and day: finished queries touching it, distinct users, and
    the rows and bytes those queries read in total."""
    base = events(query_log.where(F.col("type") == "QueryFinish"),
                  ["tables", "event_date", "user", "read_rows", "read_bytes"])
    per_table = base.select(F.explode(F.array_distinct("tables")).alias("table_name"),
                            F.col("event_date").alias("day"), "user", "read_rows",
                            "read_bytes")
    return (per_table.groupBy("table_name", "day")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.count_distinct("user").alias("distinct_users"),
                 F.sum("read_rows").alias("read_rows"),
                 F.sum("read_bytes").alias("read_bytes")))


def run_table_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_usage_report(read_log(spark, data_dir))


def user_resource_usage(query_log: DataFrame) -> DataFrame:
    """Per user and day: finished and failed queries, total duration, memory,
    CPU time and bytes read."""
    kept = query_log.where(F.col("type").isin(END_TYPES))
    base = events(kept.select("query_id", "type", "user", "event_date",
                              "query_duration_ms", "memory_usage", "read_bytes",
                              map_value("ProfileEvents", CPU_TIME).alias("cpu")),
                  ["user", "event_date", "query_duration_ms", "memory_usage",
                   "read_bytes", "cpu"])
    return (base.groupBy("user", F.col("event_date").alias("day"))
            .agg(F.count_if(F.col("type") == "QueryFinish").alias("finished"),
                 F.count_if(F.col("type") != "QueryFinish").alias("failed"),
                 F.sum("query_duration_ms").alias("duration_ms"),
                 F.sum("memory_usage").alias("memory"),
                 F.sum("cpu").alias("cpu_us"),
                 F.sum("read_bytes").alias("read_bytes")))


def run_user_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_resource_usage(read_log(spark, data_dir))


def cache_hit_ratio_by_fingerprint(query_log: DataFrame) -> DataFrame:
    """Per fingerprint: bytes read from the local cache and from storage, and
    the share served by the cache (NULL when nothing was read)."""
    kept = query_log.where(F.col("type") == "QueryFinish")
    base = events(kept.select("query_id", "type", "normalized_query_hash",
                              map_value("ProfileEvents", CACHE_BYTES).alias("c"),
                              map_value("ProfileEvents", SOURCE_BYTES).alias("s")),
                  ["normalized_query_hash", "c", "s"])
    agg = base.groupBy("normalized_query_hash").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("c").alias("cache_bytes"),
        F.sum("s").alias("source_bytes"))
    total = F.col("cache_bytes") + F.col("source_bytes")
    return agg.withColumn("hit_ratio", F.when(total != 0, F.col("cache_bytes") / total))


def run_cache_hit_ratio_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_hit_ratio_by_fingerprint(read_log(spark, data_dir))


def small_insert_offenders(query_log: DataFrame, small_rows: int = 10_000,
                           max_share: float = 0.5, max_per_second: float = 1.0) -> DataFrame:
    """Tables fed by many small inserts: per target table the insert count,
    mean rows, share under ``small_rows`` and peak inserts per second (busiest
    minute / 60), flagged when either limit is broken."""
    kept = query_log.where((F.col("type") == "QueryFinish")
                           & F.col("query_kind").isin("Insert", "AsyncInsertFlush")
                           & (F.size("tables") > 0))
    base = events(kept.select("query_id", "type", "written_rows",
                              F.try_element_at("tables", F.lit(1)).alias("table_name"),
                              F.date_trunc("minute", "event_time").alias("minute")),
                  ["table_name", "written_rows", "minute"])
    per_minute = (base.groupBy("table_name", "minute").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("written_rows").alias("rows"),
        F.count_if(F.col("written_rows") < small_rows).alias("small")))
    out = per_minute.groupBy("table_name").agg(
        F.sum("n").alias("inserts"),
        (F.sum("rows") / F.sum("n")).alias("avg_rows"),
        (F.sum("small") / F.sum("n")).alias("small_share"),
        (F.max("n") / 60.0).alias("peak_per_second"))
    return out.withColumn("flagged", (F.col("small_share") >= max_share)
                          | (F.col("peak_per_second") > max_per_second))


def run_small_insert_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_insert_offenders(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Regressions and anomalies of latency


def slow_query_regressions(query_log: DataFrame, on_day: date = date(2026, 10, 14),
                           min_runs: int = 10, factor: float = 2.0) -> DataFrame:
    """Fingerprints whose median duration on ``on_day`` is at least ``factor``
    times the previous day's, each day with at least ``min_runs`` runs."""
    prev = on_day - timedelta(days=1)
    kept = query_log.where((F.col("type") == "QueryFinish")
                           & F.col("event_date").isin(day(on_day), day(prev)))
    base = events(kept, ["normalized_query_hash", "event_date", "query_duration_ms"])
    med = exact_quantiles(base, ["normalized_query_hash", "event_date"],
                          "query_duration_ms", [0.5], names=["m"], count_name="n")
    wide = med.groupBy("normalized_query_hash").agg(
        F.max(F.when(F.col("event_date") == day(on_day), F.col("n"))).alias("runs_day"),
        F.max(F.when(F.col("event_date") == day(prev), F.col("n"))).alias("runs_prev"),
        F.max(F.when(F.col("event_date") == day(on_day), F.col("m"))).alias("median_day"),
        F.max(F.when(F.col("event_date") == day(prev), F.col("m"))).alias("median_prev"))
    return (wide.where((F.col("runs_day") >= min_runs) & (F.col("runs_prev") >= min_runs)
                       & (F.col("median_prev") > 0))
            .withColumn("ratio", F.col("median_day") / F.col("median_prev"))
            .where(F.col("ratio") >= factor))


def run_slow_query_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return slow_query_regressions(read_log(spark, data_dir))


def latency_anomalies(query_log: DataFrame, bucket_seconds: int = 600, min_runs: int = 5,
                      factor: float = 3.0) -> DataFrame:
    """Ten-minute buckets whose nearest-rank p90 latency exceeds ``factor``
    times the fingerprint's usual p90 (median of its bucket p90s)."""
    base = events(query_log.where(F.col("type") == "QueryFinish"),
                  ["normalized_query_hash", "event_time", "query_duration_ms"])
    bucketed = base.withColumn("bucket", time_bucket("event_time", bucket_seconds))
    per_bucket = exact_quantiles(bucketed, ["normalized_query_hash", "bucket"],
                                 "query_duration_ms", [0.9], method="nearest",
                                 names=["p90"], count_name="runs")
    baseline = exact_quantiles(per_bucket, ["normalized_query_hash"], "p90", [0.5],
                               names=["baseline"])
    return (per_bucket.join(baseline, "normalized_query_hash")
            .where((F.col("runs") >= min_runs)
                   & (F.col("p90") > F.lit(factor) * F.col("baseline")))
            .select("normalized_query_hash", "bucket", "runs",
                    F.col("p90").cast("bigint").alias("p90"), "baseline"))


def run_latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_anomalies(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Fingerprints of query texts; distributed fan-out


def query_fingerprint(query_log: DataFrame) -> DataFrame:
    """Groups query texts that differ only in literals and white space:
    per normalized text, the number of queries and of stored fingerprints."""
    from olapkit.functions.text import normalize_query_text
    base = events(query_log, ["query", "normalized_query_hash"])
    return (base.groupBy(normalize_query_text("query").alias("normalized_query"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.count_distinct("normalized_query_hash").alias("stored_fingerprints")))


def run_query_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_fingerprint(read_log(spark, data_dir))


def distributed_query_fanout(query_log: DataFrame) -> DataFrame:
    """For each initial query that sent secondary queries to other nodes: the
    number of secondaries, the nodes involved and the rows read in total.

    Initial and secondary rows are unioned and grouped on the initial query's
    id, so no join is needed and each group is bounded by the cluster size.
    """
    finished = events(query_log.where(F.col("type") == "QueryFinish"),
                      ["is_initial_query", "initial_query_id", "host", "read_rows"])
    initial = finished.where(F.col("is_initial_query") == 1).select(
        F.col("query_id").alias("key"), F.lit(None).cast("string").alias("secondary"),
        "host", "read_rows", F.lit(True).alias("is_initial"))
    secondary = finished.where(F.col("is_initial_query") == 0).select(
        F.col("initial_query_id").alias("key"), F.col("query_id").alias("secondary"),
        "host", "read_rows", F.lit(False).alias("is_initial"))
    grouped = initial.unionByName(secondary).groupBy("key").agg(
        F.count_distinct("secondary").alias("secondaries"),
        F.count_distinct("host").alias("hosts"),
        F.sum("read_rows").alias("total_read_rows"),
        F.max("is_initial").alias("has_initial"))
    return (grouped.where(F.col("has_initial") & (F.col("secondaries") > 0))
            .select(F.col("key").alias("initial_query_id"), "secondaries", "hosts",
                    "total_read_rows"))


def run_distributed_query_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributed_query_fanout(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Approximate answers for logs too large for exact ones


def approx_latency_quantiles(query_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 duration per fingerprint and day from a quantile
    sketch (rank error about ``1 / accuracy``), with exact run counts."""
    base = events(query_log.where(F.col("type") == "QueryFinish"),
                  ["normalized_query_hash", "event_date", "query_duration_ms"])
    q = F.percentile_approx("query_duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (base.groupBy("normalized_query_hash", F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("normalized_query_hash", "day", "runs",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def run_approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_latency_quantiles(read_log(spark, data_dir))


def approx_distinct_queries(query_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct initial queries per day from a HyperLogLog++ sketch;
    copies of rows do not change a sketch, so no de-duplication is needed."""
    return (query_log.groupBy(F.col("event_date").alias("day"))
            .agg(F.approx_count_distinct("initial_query_id", rsd).cast("double")
                 .alias("approx_queries")))


def run_approx_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_queries(read_log(spark, data_dir))


def approx_top_fingerprints(query_log: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent finished-query fingerprints and their counts.

    Counting is one hash aggregation with map-side combining, whose state is
    one counter per fingerprint per task; the counts it returns are exact,
    which is within any error bound.
    """
    base = events(query_log.where(F.col("type") == "QueryFinish"), ["normalized_query_hash"])
    return (base.groupBy("normalized_query_hash").agg(F.count(F.lit(1)).alias("approx_count"))
            .orderBy(F.desc("approx_count"), "normalized_query_hash").limit(k))


def run_approx_top_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_fingerprints(read_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views of the same names) of what the
# reports above compute with their default parameters.

_HOUR = "date_trunc('hour', event_time AT TIME ZONE 'UTC')"
_USER = '"user"'

HOURLY_LOAD_SQL = f"""
WITH k AS (
  SELECT {_HOUR} AS hr, normalized_query_hash AS h, query_duration_ms AS d, memory_usage AS m,
         {profile_event(CPU_TIME)} AS c, {profile_event(CPU_WAIT)} AS w
  FROM {event_once(f"type = 'QueryFinish' AND query_kind = 'Select' AND event_time BETWEEN "
                   f"{AS_OF} - INTERVAL 7 DAY AND {AS_OF} AND NOT ({_USER} ILIKE '%internal%')")})
SELECT CASE WHEN GROUPING(hr) = 1 THEN NULL ELSE hr END AS ts, GROUPING(hr) = 1 AS is_total,
  COUNT(DISTINCT h) AS unique_query, COUNT(*) AS query_count,
  CAST(round_even(COUNT(*) / 3600.0, 0) AS BIGINT) AS qps,
  MIN(d) AS duration_min, CAST(round_even({interpolated_sql('d', 5)}, 0) AS BIGINT) AS duration_p50,
  CAST(round_even({interpolated_sql('d', 9)}, 0) AS BIGINT) AS duration_p90, MAX(d) AS duration_max,
  {readable_size_sql('MIN(m)')} AS mem_min, {readable_size_sql(interpolated_sql('m', 5))} AS mem_p50,
  {readable_size_sql(interpolated_sql('m', 9))} AS mem_p90, {readable_size_sql('MAX(m)')} AS mem_max,
  MIN(c) AS cpu_min, CAST(round_even({interpolated_sql('c', 5)}, 0) AS BIGINT) AS cpu_p50,
  CAST(round_even({interpolated_sql('c', 9)}, 0) AS BIGINT) AS cpu_p90, MAX(c) AS cpu_max,
  MIN(w) AS cpu_wait_min, CAST(round_even({interpolated_sql('w', 5)}, 0) AS BIGINT) AS cpu_wait_p50,
  CAST(round_even({interpolated_sql('w', 9)}, 0) AS BIGINT) AS cpu_wait_p90, MAX(w) AS cpu_wait_max
FROM k GROUP BY ROLLUP (hr)
"""

QUERY_KINDS_SQL = f"""
SELECT {_HOUR} AS ts,
  {", ".join(f"COUNT(*) FILTER (WHERE query_kind = '{k}') AS n_{_snake(k)}" for k in QUERY_KINDS)}
FROM {event_once(f"event_time BETWEEN {AS_OF} - INTERVAL 1 DAY AND {AS_OF}")}
GROUP BY 1
"""

MEMORY_BY_FINGERPRINT_SQL = f"""
SELECT normalized_query_hash, query, "user", COUNT(*) AS nb_query,
       CAST(SUM(memory_usage) AS BIGINT) AS memory
FROM {event_once(f"event_time >= {AS_OF} - INTERVAL 1 DAY AND query_kind = 'Select' AND "
                 f"type = 'QueryFinish' AND {_USER} <> 'monitoring-internal'")}
GROUP BY ALL
"""

TOP_RESOURCE_QUERIES_SQL = f"""
SELECT query_id, type, event_time AT TIME ZONE 'UTC' AS event_time, initial_query_id,
       memory_usage, {readable_size_sql('memory_usage')} AS memory,
       {profile_event(USER_TIME)} AS user_cpu, {profile_event(SYSTEM_TIME)} AS system_cpu,
       normalized_query_hash
FROM {event_once()} ORDER BY memory_usage DESC, query_id, type LIMIT 10
"""

RECENT_SCANS_SQL = f"""
SELECT query_id, query, tables[1] AS table_name, {profile_event(SELECTED_MARKS)} AS selected_marks,
       {readable_quantity_sql(profile_event(SELECTED_ROWS))} AS selected_rows,
       CAST(query_duration_ms AS VARCHAR) || ' ms' AS query_duration
FROM {event_once("type = 'QueryFinish' AND query_kind = 'Select' AND "
                 "(tables = ['web.page_hits'] OR tables = ['web.trips'])")}
ORDER BY initial_query_start_time DESC NULLS LAST, query_id LIMIT 2
"""

RECENT_MEMORY_SQL = f"""
SELECT query_id, query, CAST(query_duration_ms AS VARCHAR) || ' ms' AS query_duration,
       {readable_size_sql('memory_usage')} AS memory_usage
FROM {event_once("type = 'QueryFinish' AND list_has_any(tables, ['web.page_hits'])")}
ORDER BY initial_query_start_time DESC NULLS LAST, query_id LIMIT 3
"""

SLOW_QUERY_RUNS_SQL = f"""
WITH f AS {event_once("type = 'QueryFinish'")},
top AS (SELECT normalized_query_hash FROM f GROUP BY 1
        ORDER BY COUNT(*) DESC, normalized_query_hash LIMIT 1)
SELECT query_id, normalized_query_hash, type, read_rows, {profile_event(CPU_WAIT)} AS os_cpu_wait,
       {readable_size_sql(profile_event(CACHE_BYTES))} AS read_from_cache,
       {readable_size_sql(profile_event(SOURCE_BYTES))} AS read_from_storage,
       read_bytes, query_duration_ms, result_rows,
       event_time_microseconds AT TIME ZONE 'UTC' AS event_time_microseconds
FROM f JOIN top USING (normalized_query_hash)
"""

ERRORS_SQL = f"""
SELECT {_HOUR} AS hour, exception_code, COUNT(*) AS error_count
FROM {event_once(f"event_time > {AS_OF} - INTERVAL 48 HOUR AND exception <> ''")}
GROUP BY ALL
"""

QUERY_AUDIT_SQL = f"""
SELECT query_id, host, event_time AT TIME ZONE 'UTC' AS event_time, query, projections,
       Settings AS settings
FROM {event_once("type = 'QueryFinish' AND starts_with(lower(query), "
                 "'select count() from web.page_hits')")}
"""

TABLE_USAGE_SQL = f"""
SELECT t AS table_name, event_date AS day, COUNT(*) AS queries,
       COUNT(DISTINCT "user") AS distinct_users, CAST(SUM(read_rows) AS BIGINT) AS read_rows,
       CAST(SUM(read_bytes) AS BIGINT) AS read_bytes
FROM (SELECT unnest(list_distinct(tables)) AS t, * FROM {event_once("type = 'QueryFinish'")})
GROUP BY ALL
"""

USER_RESOURCE_SQL = f"""
SELECT "user", event_date AS day, COUNT(*) FILTER (WHERE type = 'QueryFinish') AS finished,
       COUNT(*) FILTER (WHERE type <> 'QueryFinish') AS failed,
       CAST(SUM(query_duration_ms) AS BIGINT) AS duration_ms,
       CAST(SUM(memory_usage) AS BIGINT) AS memory,
       CAST(SUM({profile_event(CPU_TIME)}) AS BIGINT) AS cpu_us,
       CAST(SUM(read_bytes) AS BIGINT) AS read_bytes
FROM {event_once("type IN ('QueryFinish', 'ExceptionBeforeStart', 'ExceptionWhileProcessing')")}
GROUP BY ALL
"""

CACHE_HIT_RATIO_SQL = f"""
SELECT normalized_query_hash, COUNT(*) AS runs,
       CAST(SUM({profile_event(CACHE_BYTES)}) AS BIGINT) AS cache_bytes,
       CAST(SUM({profile_event(SOURCE_BYTES)}) AS BIGINT) AS source_bytes,
       CASE WHEN SUM({profile_event(CACHE_BYTES)}) + SUM({profile_event(SOURCE_BYTES)}) = 0
            THEN NULL ELSE SUM({profile_event(CACHE_BYTES)}) /
                 (SUM({profile_event(CACHE_BYTES)}) + SUM({profile_event(SOURCE_BYTES)})) END
         AS hit_ratio
FROM {event_once("type = 'QueryFinish'")} GROUP BY 1
"""

SMALL_INSERT_OFFENDERS_SQL = f"""
WITH k AS (SELECT tables[1] AS table_name, written_rows,
                  date_trunc('minute', event_time AT TIME ZONE 'UTC') AS minute
           FROM {event_once("type = 'QueryFinish' AND query_kind IN ('Insert', 'AsyncInsertFlush') "
                            "AND len(tables) > 0")}),
m AS (SELECT table_name, MAX(n) AS peak FROM
        (SELECT table_name, minute, COUNT(*) AS n FROM k GROUP BY ALL) GROUP BY 1)
SELECT table_name, COUNT(*) AS inserts, AVG(written_rows) AS avg_rows,
       AVG(CASE WHEN written_rows < 10000 THEN 1.0 ELSE 0.0 END) AS small_share,
       ANY_VALUE(peak) / 60.0 AS peak_per_second,
       AVG(CASE WHEN written_rows < 10000 THEN 1.0 ELSE 0.0 END) >= 0.5
         OR ANY_VALUE(peak) / 60.0 > 1 AS flagged
FROM k JOIN m USING (table_name) GROUP BY table_name
"""

SLOW_QUERY_REGRESSIONS_SQL = f"""
WITH f AS {event_once("type = 'QueryFinish' AND event_date IN (DATE '2026-10-14', DATE '2026-10-13')")},
s AS (SELECT normalized_query_hash,
        COUNT(*) FILTER (WHERE event_date = DATE '2026-10-14') AS runs_day,
        COUNT(*) FILTER (WHERE event_date = DATE '2026-10-13') AS runs_prev,
        quantile_cont(query_duration_ms, 0.5) FILTER (WHERE event_date = DATE '2026-10-14') AS median_day,
        quantile_cont(query_duration_ms, 0.5) FILTER (WHERE event_date = DATE '2026-10-13') AS median_prev
      FROM f GROUP BY 1)
SELECT *, median_day / median_prev AS ratio FROM s
WHERE runs_day >= 10 AND runs_prev >= 10 AND median_prev > 0 AND median_day / median_prev >= 2
"""

_NEAREST_RANK_P90 = """
  (SELECT key_h, bucket, COUNT(*) AS runs,
          MIN(d) FILTER (WHERE rk * 10 >= 9 * n) AS p90
   FROM (SELECT normalized_query_hash AS key_h, bucket, query_duration_ms AS d,
                ROW_NUMBER() OVER (PARTITION BY normalized_query_hash, bucket
                                   ORDER BY query_duration_ms) AS rk,
                COUNT(*) OVER (PARTITION BY normalized_query_hash, bucket) AS n
         FROM b)
   GROUP BY ALL)"""

LATENCY_ANOMALIES_SQL = f"""
WITH b AS (SELECT *, to_timestamp(floor(epoch(event_time) / 600) * 600) AT TIME ZONE 'UTC' AS bucket
           FROM {event_once("type = 'QueryFinish'")}),
p AS {_NEAREST_RANK_P90},
base AS (SELECT key_h, quantile_cont(p90, 0.5) AS baseline FROM p GROUP BY 1)
SELECT key_h AS normalized_query_hash, bucket, runs, p90, baseline
FROM p JOIN base USING (key_h) WHERE runs >= 5 AND p90 > 3 * baseline
"""

DISTRIBUTED_FANOUT_SQL = f"""
WITH f AS {event_once("type = 'QueryFinish'")},
i AS (SELECT query_id, host, read_rows FROM f WHERE is_initial_query = 1),
s AS (SELECT initial_query_id, query_id, host, read_rows FROM f WHERE is_initial_query = 0)
SELECT i.query_id AS initial_query_id, COUNT(DISTINCT s.query_id) AS secondaries,
       (SELECT COUNT(DISTINCT h) FROM (SELECT unnest(list(s.host) || [ANY_VALUE(i.host)]) AS h)) AS hosts,
       ANY_VALUE(i.read_rows) + SUM(s.read_rows) AS total_read_rows
FROM i JOIN s ON s.initial_query_id = i.query_id GROUP BY i.query_id
"""

APPROX_TOP_FINGERPRINTS_SQL = f"""
SELECT normalized_query_hash, COUNT(*) AS approx_count
FROM {event_once("type = 'QueryFinish'")} GROUP BY 1
ORDER BY approx_count DESC, normalized_query_hash LIMIT 20
"""

PATTERN_BY_TABLES_SQL = f"""
SELECT tables, COUNT(*) AS query_count
FROM {event_once("event_date = DATE '2026-10-14' AND type = 'QueryFinish' AND "
                 "query_kind = 'Select' AND query ILIKE '%final%'")}
GROUP BY tables
ORDER BY query_count DESC, '[' || array_to_string(list_transform(tables, lambda x: '''' || x || ''''), ',') || ']'
LIMIT 1000
"""

INSERT_SIZES_SQL = f"""
WITH stmt AS (
  SELECT query FROM (
    SELECT query, COUNT(DISTINCT query_id) AS runs, MIN(query_id) AS qid FROM query_log
    WHERE event_time > {AS_OF} - INTERVAL 5 HOUR AND query_kind = 'Insert'
      AND type = 'QueryFinish' GROUP BY query ORDER BY runs DESC, query, qid LIMIT 1) s),
k AS (SELECT * FROM {event_once(f"event_time > {AS_OF} - INTERVAL 10 HOUR")}
      WHERE query IN (SELECT query FROM stmt))
SELECT {_HOUR} AS hour, COUNT(*) AS queries, COUNT(*) FILTER (WHERE exception <> '') AS failed_queries,
       AVG(COALESCE(written_rows, 0)) FILTER (WHERE type = 'QueryFinish' AND exception = '')
         AS avg_rows_per_insert
FROM k GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Exact latency percentiles per statement kind and day


def kind_latency_percentiles(query_log: DataFrame) -> DataFrame:
    """Per statement kind and day: finished runs and exact p50, p90 and p99
    duration (linear interpolation), from value counts so that a kind
    holding most of the log is spread over many tasks."""
    base = events(query_log.where(F.col("type") == "QueryFinish"),
                  ["query_kind", "event_date", "query_duration_ms"])
    return exact_quantiles(base.withColumnRenamed("event_date", "day"), ["query_kind", "day"],
                           "query_duration_ms", [0.5, 0.9, 0.99], names=["p50", "p90", "p99"],
                           count_name="runs", large_groups=True).select("query_kind", "day", "runs", "p50", "p90",
                                                     "p99")


def run_kind_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return kind_latency_percentiles(read_log(spark, data_dir))


KIND_LATENCY_PERCENTILES_SQL = f"""
SELECT query_kind, event_date AS day, COUNT(*) AS runs,
       quantile_cont(query_duration_ms, 0.5) AS p50, quantile_cont(query_duration_ms, 0.9) AS p90,
       quantile_cont(query_duration_ms, 0.99) AS p99
FROM {event_once("type = 'QueryFinish'")} GROUP BY ALL
"""

# The same normalization in RE2 syntax, which has no look-behind: the
# character before a number is captured and written back.
_SQL_LITERAL_RE2 = "'(?:[^'\\\\]|\\\\.|'')*'"
_SQL_NUMBER_RE2 = "(^|[^A-Za-z0-9_])[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_SQL_LIST_RE2 = "\\(\\s*\\?(?:\\s*,\\s*\\?)*\\s*\\)"

QUERY_FINGERPRINT_SQL = f"""
SELECT trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(query,
         '{_SQL_LITERAL_RE2.replace("'", "''")}', '?', 'g'), '{_SQL_NUMBER_RE2}', '\\1?', 'g'),
         '{_SQL_LIST_RE2}', '(?..)', 'g'), '\\s+', ' ', 'g')) AS normalized_query,
       COUNT(*) AS queries, COUNT(DISTINCT normalized_query_hash) AS stored_fingerprints
FROM {event_once()} GROUP BY 1
"""

_BAR_GLYPHS_SQL = "'▁▂▃▄▅▆▇█'"


def _bar_sql(value: str) -> str:
    """A 100-slot text bar of ``value`` over bucket start ``b`` per fingerprint."""
    return f"""(SELECT h, array_to_string(list_transform(range(100), lambda i: coalesce(
        (list_filter(glyphs, lambda g: g.slot = i))[1].glyph, ' ')), '') AS bar
   FROM (SELECT h, list(struct_pack(slot := slot, glyph := glyph)) AS glyphs
         FROM (SELECT h, slot, CASE WHEN height > 0 AND top > 0 THEN substr({_BAR_GLYPHS_SQL},
                 CAST(least(greatest(ceil(8 * height / top), 1), 8) AS INTEGER), 1) END AS glyph
               FROM (SELECT h, slot, height, MAX(height) OVER (PARTITION BY h) AS top
                     FROM (SELECT l.h, (l.b - m.lo) * 100 // (m.hi - m.lo + 1) AS slot,
                                  AVG({value}) AS height
                           FROM level1 l JOIN bounds m USING (h) GROUP BY ALL)))
         WHERE glyph IS NOT NULL GROUP BY h))"""


LATENCY_TREND_SQL = f"""
WITH e AS {event_once("event_date >= DATE '2026-10-13' AND " + '"user"' +
                      " NOT IN ('monitoring-internal', 'operator-internal')")},
level1 AS (SELECT normalized_query_hash AS h,
                  CAST(floor(epoch(event_time) / 600) * 600 AS BIGINT) AS b, COUNT(*) AS c,
                  CAST(list_sort(list(query_duration_ms))[CAST(greatest(ceil(0.9 * COUNT(*)), 1)
                       AS BIGINT)] AS DOUBLE) AS q
           FROM e GROUP BY ALL),
bounds AS (SELECT h, MIN(b) AS lo, MAX(b) AS hi FROM level1 GROUP BY h),
top AS (SELECT h, SUM(c) AS cnt, quantile_cont(q, 0.5) AS median_q FROM level1 GROUP BY h
        HAVING quantile_cont(q, 0.5) > 5 ORDER BY cnt DESC, h LIMIT 100),
bq AS {_bar_sql("q")},
bc AS {_bar_sql("c")},
sample AS (SELECT normalized_query_hash AS h, MIN(query) AS q FROM e GROUP BY 1)
SELECT top.h AS normalized_query_hash, CAST(cnt AS BIGINT) AS cnt, median_q,
       coalesce(bq.bar, repeat(' ', 100)) AS bar_q, coalesce(bc.bar, repeat(' ', 100)) AS bar_c,
       substr(regexp_replace(sample.q, '\\s+', ' ', 'g'), 1, 100) AS sample_query
FROM top LEFT JOIN bq USING (h) LEFT JOIN bc USING (h) JOIN sample USING (h)
"""

LATENCY_BY_TABLE_SQL = f"""
WITH e AS {event_once("event_date >= DATE '2026-10-13' AND " + '"user"' +
                      " NOT IN ('monitoring-internal', 'operator-internal')")},
n AS (SELECT unnest(list_distinct(tables)) AS t, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour,
             query_duration_ms AS d FROM e),
h AS (SELECT t, hour, COUNT(*) AS c, list_sort(list(d))[CAST((9 * COUNT(*) + 9) // 10 AS BIGINT)] AS p FROM n GROUP BY ALL),
s AS (SELECT t, MAX(p) AS top, unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY t),
b AS (SELECT s.t, string_agg(CASE WHEN coalesce(p, 0) = 0 THEN ' '
                                  ELSE substr('▁▂▃▄▅▆▇█', CAST((8 * p + top - 1) // top AS BIGINT), 1) END, ''
                             ORDER BY s.hour) AS trend
      FROM s LEFT JOIN h ON h.t = s.t AND h.hour = s.hour GROUP BY s.t)
SELECT h.t AS "table", hour, c AS query_count, p AS p90_ms, trend FROM h JOIN b USING (t)
"""
