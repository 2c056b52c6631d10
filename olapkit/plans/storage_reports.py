"""Reports over storage metadata and server logs: parts, part events, merges,
mutations, text log and running queries.

Inputs are the snapshot tables of data parts (``parts``), running merges
(``merges``), rewrites (``mutations``) and the event logs ``part_log`` and
``text_log``.  Logs may contain exact repeat rows, which are dropped where a
report says rows count once.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from olapkit.functions.formatting import readable_size, readable_timedelta
from olapkit.plans.common import EVENT_KEY, END_TYPES, as_utc, read_log, ts
from olapkit.plans.sqltext import AS_OF, readable_size_sql
from olapkit.operators.aggregates import distinct_rows
from olapkit.operators.graph import walk_to_root
from olapkit.sources.tables import read_table


def _active(parts: DataFrame) -> DataFrame:
    return parts.where(F.col("active") == 1)


# ---------------------------------------------------------------------------
# Parts


def report_parts_per_partition(parts: DataFrame, table_pattern: str = "trips",
                               database_pattern: str = "web") -> DataFrame:
    """Rows and active part count per partition of matching tables on each
    node, most parts first.  Patterns use LIKE wildcards, case-sensitive."""
    kept = _active(parts).where(F.col("table").like(table_pattern)
                                & F.col("database").like(database_pattern))
    return (kept.groupBy("host", "database", "table", "partition")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("part_count"))
            .orderBy(F.desc("part_count"), "host", "database", "table", "partition"))


def run_report_parts_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_parts_per_partition(read_log(spark, data_dir, "parts"))


def report_table_summary(parts: DataFrame, database: str | None = None) -> DataFrame:
    """Per table on each node: active parts, partitions, marks, rows, sizes
    and the compressed share in percent."""
    kept = _active(parts)
    if database is not None:
        kept = kept.where(F.col("database") == database)
    agg = kept.groupBy("host", "database", "table").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count_distinct("partition").alias("partitions"),
        F.sum("marks").alias("marks"), F.sum("rows").alias("rows"),
        F.sum("data_compressed_bytes").alias("_c"),
        F.sum("data_uncompressed_bytes").alias("_u"))
    return (agg.select(
        "host", "database", "table", "parts", "partitions", "marks", "rows",
        readable_size("_c").alias("compressed"), readable_size("_u").alias("uncompressed"),
        F.when(F.col("_u") != 0, F.bround(F.col("_c") * 100.0 / F.col("_u"), 2))
        .alias("percentage"))
        .orderBy("database", "table", "host"))


def run_report_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_table_summary(read_log(spark, data_dir, "parts"))


def report_compression(parts: DataFrame, database: str | None = None) -> DataFrame:
    """Compressed and raw size per table over all nodes, and their ratio."""
    kept = _active(parts)
    if database is not None:
        kept = kept.where(F.col("database") == database)
    agg = kept.groupBy("database", "table").agg(
        F.sum("data_compressed_bytes").alias("compressed_bytes"),
        F.sum("data_uncompressed_bytes").alias("uncompressed_bytes"))
    return (agg.select(
        "database", "table", "compressed_bytes", "uncompressed_bytes",
        readable_size("compressed_bytes").alias("compressed"),
        readable_size("uncompressed_bytes").alias("uncompressed"),
        F.when(F.col("uncompressed_bytes") != 0,
               F.col("compressed_bytes") / F.col("uncompressed_bytes")).alias("ratio"))
        .orderBy("table", "database"))


def run_report_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_compression(read_log(spark, data_dir, "parts"))


def report_storage_size(parts: DataFrame, table: str = "price_paid",
                        by: str = "partition") -> DataFrame:
    """Readable on-disk size of the active parts of ``table``, per partition
    (``by='partition'``) or for the whole table (``by='table'``)."""
    if by not in ("partition", "table"):
        raise ValueError("by is 'partition' or 'table'")
    kept = _active(parts).where(F.col("table") == table)
    agg = kept.groupBy(F.col(by).alias("group")).agg(F.sum("bytes_on_disk").alias("bytes"))
    return agg.select("group", "bytes", readable_size("bytes").alias("size")).orderBy("group")


def run_report_storage_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_storage_size(read_log(spark, data_dir, "parts"))


def report_part_placement(parts: DataFrame, table: str = "trips") -> DataFrame:
    """Storage tier (disk) of each active part of ``table``."""
    return (_active(parts).where(F.col("table") == table)
            .select("host", "name", "partition", "disk_name", "modification_time")
            .orderBy("host", "name"))


def run_report_part_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_part_placement(read_log(spark, data_dir, "parts"))


# ---------------------------------------------------------------------------
# Part events


def report_new_parts(part_log: DataFrame, as_of: datetime | None = None,
                     hours: int = 2) -> DataFrame:
    """New parts, rows and bytes written per minute and table over the last
    ``hours`` (failed inserts included)."""
    as_of = as_utc(as_of)
    kept = part_log.where((F.col("event_type") == "NewPart")
                          & (F.col("event_time") > ts(as_of - timedelta(hours=hours))))
    agg = kept.distinct().groupBy(F.date_trunc("minute", "event_time").alias("minute"),
                                  "table").agg(
        F.count(F.lit(1)).alias("new_parts"), F.sum("rows").alias("total_written_rows"),
        F.sum("size_in_bytes").alias("_bytes"))
    return (agg.select("minute", "table", "new_parts", "total_written_rows",
                       readable_size("_bytes").alias("total_bytes_on_disk"))
            .orderBy(F.asc("minute"), F.desc("table")))


def run_report_new_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_new_parts(read_log(spark, data_dir, "part_log"))


def too_many_parts_alert(parts: DataFrame, part_log: DataFrame, threshold: int = 10,
                         as_of: datetime | None = None) -> DataFrame:
    """Partitions with at least ``threshold`` active parts, with the table's
    successful new parts in the hour before ``as_of``."""
    as_of = as_utc(as_of)
    crowded = (_active(parts).groupBy("host", "database", "table", "partition")
               .agg(F.count(F.lit(1)).alias("active_parts"),
                    F.sum("rows").alias("active_rows"))
               .where(F.col("active_parts") >= threshold))
    recent = (part_log.where((F.col("event_type") == "NewPart") & (F.col("error") == 0)
                             & (F.col("event_time") > ts(as_of - timedelta(hours=1))))
              .distinct()
              .groupBy("host", "database", "table")
              .agg(F.count(F.lit(1)).alias("new_parts_last_hour")))
    return (crowded.join(recent, ["host", "database", "table"], "left")
            .select("host", "database", "table", "partition", "active_parts", "active_rows",
                    F.coalesce("new_parts_last_hour", F.lit(0)).cast("bigint")
                    .alias("new_parts_last_hour")))


def run_too_many_parts_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return too_many_parts_alert(read_log(spark, data_dir, "parts"),
                                read_log(spark, data_dir, "part_log"))


def part_lineage(part_log: DataFrame) -> DataFrame:
    """For each current merged part: the distinct inserted parts it descends
    from and the span of their insert times.

    A part is consumed by the merge whose sources name it, so the merge
    history is a forest whose roots are the current merged parts.  Every
    name walks up to its root by pointer jumping; the leaves (names without
    a merge record) are then counted per root.
    """
    scope = ["host", "database", "table"]
    # Copies of an event need no removal here: they add no name, no link and no other time.
    merges = part_log.where(F.col("event_type") == "MergeParts").select(*scope, "part_name", "merged_from")
    consumed = merges.select(*scope, F.explode("merged_from").alias("name"),
                             F.col("part_name").alias("parent"))
    merged = merges.select(*scope, F.col("part_name").alias("name")).distinct()
    tops = (merged.join(consumed.select(*scope, "name"), scope + ["name"], "left_anti")
            .select(*scope, "name", F.lit(None).cast("string").alias("parent")))
    edges = consumed.unionByName(tops).distinct()
    rooted = walk_to_root(edges, "name", "parent", scope)
    # What the log says of each name, in one row: joined once, however many rounds the walk took.
    is_merge = F.col("event_type") == "MergeParts"
    inserted = F.when(~is_merge, F.col("event_time"))
    names = (part_log.where(is_merge | ((F.col("event_type") == "NewPart") & (F.col("error") == 0)))
             .groupBy(*scope, F.col("part_name").alias("name"))
             .agg(F.bool_or(is_merge).alias("merged"), F.min(inserted).alias("t0"), F.max(inserted).alias("t1")))
    descent = rooted.where(F.col("root").isNotNull()).select(*scope, F.col("root").alias("part_name"), "name").distinct()
    per_final = (descent.join(names, scope + ["name"], "left")
                 .where(~F.coalesce("merged", F.lit(False)))
                 .groupBy(*scope, "part_name")
                 .agg(F.count(F.lit(1)).alias("leaf_parts"), F.min("t0").alias("first_insert"),
                      F.max("t1").alias("last_insert")))
    # A final merge whose sources list is empty descends from no inserted part.
    return (tops.select(*scope, F.col("name").alias("part_name"))
            .join(per_final, scope + ["part_name"], "left")
            .select(*scope, "part_name",
                    F.coalesce("leaf_parts", F.lit(0)).cast("bigint").alias("leaf_parts"),
                    "first_insert", "last_insert"))


def run_part_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return part_lineage(read_log(spark, data_dir, "part_log"))


# ---------------------------------------------------------------------------
# Merges and mutations


def report_merge_eta(merges: DataFrame, table: str | None = None) -> DataFrame:
    """Time left for each running merge (``elapsed / progress - elapsed``),
    soonest first; a merge without progress has no estimate and sorts last."""
    kept = merges if table is None else merges.where(F.col("table") == table)
    eta = F.when(F.col("progress") != 0,
                 F.col("elapsed") / F.col("progress") - F.col("elapsed"))
    return (kept.select("host", "database", "table",
                        F.bround("elapsed", 0).alias("time"),
                        F.bround("progress", 4).alias("percent"),
                        eta.alias("eta_seconds"),
                        readable_timedelta(eta).alias("eta"),
                        "num_parts", "result_part_name")
            .orderBy(F.col("eta_seconds").asc_nulls_last(), "host", "database", "table",
                     "result_part_name"))


def run_report_merge_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_merge_eta(read_log(spark, data_dir, "merges"))


def report_pending_mutations(mutations: DataFrame) -> DataFrame:
    """Unfinished mutations on every node with parts still to rewrite and
    the last failure ('' when it never failed)."""
    return (mutations.where(F.col("is_done") == 0)
            .select("host", "database", "table", "mutation_id", "command", "create_time",
                    "parts_to_do_names", "parts_to_do",
                    F.coalesce("latest_fail_reason", F.lit("")).alias("latest_fail_reason"))
            .orderBy("host", "database", "table", "mutation_id"))


def run_report_pending_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_pending_mutations(read_log(spark, data_dir, "mutations"))


# ---------------------------------------------------------------------------
# Running queries and connections, derived from the query log


def running_queries(query_log: DataFrame, as_of: datetime | None = None,
                    max_age: timedelta | None = None) -> DataFrame:
    """Queries running at ``as_of``: started before it and with no end row
    logged by then.  The log can lose an end row; ``max_age`` leaves out queries
    that would have been running for longer."""
    as_of = as_utc(as_of)
    window = query_log.where(F.col("event_time") <= ts(as_of))
    if max_age is not None:
        window = window.where(F.col("event_time") >= ts(as_of - max_age))
    rows = distinct_rows(window, EVENT_KEY, ["host", "user", "query", "query_start_time",
                                             "normalized_query_hash", "memory_usage"])
    started = rows.where(F.col("type") == "QueryStart")
    ended = rows.where(F.col("type").isin(END_TYPES)).select("query_id")
    return started.join(ended, "query_id", "left_anti")


def report_running_queries(query_log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Queries running now on every node, each query's elapsed seconds and an
    estimate of the memory they hold.

    A query's memory is logged when it ends, so ``expected_memory`` is the mean
    over the last day's finished runs of its fingerprint, NULL without any;
    ``host_expected_memory`` adds it up per node."""
    as_of = as_utc(as_of)
    finished = query_log.where((F.col("type") == "QueryFinish")
                               & F.col("event_time").between(ts(as_of - timedelta(days=1)), ts(as_of)))
    usual = finished.groupBy("normalized_query_hash").agg(
        F.avg("memory_usage").cast("long").alias("expected_memory"))
    running = running_queries(query_log, as_of).join(usual, "normalized_query_hash", "left")
    per_host = running.groupBy("host").agg(F.sum("expected_memory").alias("_total"))
    return (running.join(per_host, "host")
            .select("host", "query_id", "user",
                    (F.unix_micros(ts(as_of)) - F.unix_micros("query_start_time"))
                    .cast("double").__truediv__(1e6).alias("elapsed_s"),
                    "expected_memory", readable_size("_total").alias("host_expected_memory"),
                    "query")
            .orderBy("host", "query_id"))


def run_report_running_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_running_queries(read_log(spark, data_dir))


def report_connections(metrics: DataFrame) -> DataFrame:
    """Open connections per node: its gauges that count the connections of one
    protocol each, which are those whose name ends in ``Connection``.  A node
    without any such gauge is listed with 0."""
    gauge = F.col("metric").endswith("Connection")
    return (metrics.groupBy("host")
            .agg(F.coalesce(F.sum(F.when(gauge, F.col("value"))), F.lit(0)).alias("connections"))
            .orderBy("host"))


def run_report_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_connections(read_table(spark, data_dir, "metrics"))


# ---------------------------------------------------------------------------
# Server restarts from the text log

START_MARK = "Starting"
SHUTDOWN_MARK = "Shutting"


def report_restarts(text_log: DataFrame,
                    since: datetime = datetime(2026, 10, 1, tzinfo=timezone.utc),
                    thread: str = "srv-main", logger: str = "Application") -> DataFrame:
    """Start and shutdown messages of the server's main thread since
    ``since``, newest first; repeated rows are kept."""
    return (text_log.where((F.col("thread_name") == thread)
                           & (F.col("logger_name") == logger)
                           & (F.col("event_time") > ts(since))
                           & (F.col("message").contains(SHUTDOWN_MARK)
                              | F.col("message").contains(START_MARK)))
            .select("host", "event_time", "message")
            .orderBy(F.desc("event_time"), "host", "message"))


def run_report_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_restarts(read_log(spark, data_dir, "text_log"))


def restart_downtime(text_log: DataFrame, thread: str = "srv-main",
                     logger: str = "Application") -> DataFrame:
    """Per node restart: when the server came back, when it last began
    shutting down before that, the downtime, and whether it crashed (came
    back with no shutdown since the previous restart)."""
    rows = (text_log.where((F.col("thread_name") == thread) & (F.col("logger_name") == logger))
            .select("host", "event_time_microseconds", "message").distinct())
    t = F.col("event_time_microseconds")
    w = Window.partitionBy("host").orderBy(t, "message")
    is_start = F.col("message").contains(START_MARK)
    marked = (rows.withColumn("_start", is_start)
              .withColumn("_prev_start", F.lag("_start").over(w))
              .withColumn("_run_start", F.col("_start")
                          & F.coalesce(~F.col("_prev_start"), F.lit(True))))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = (marked
              .withColumn("_last_shut", F.last(F.when(F.col("message").contains(SHUTDOWN_MARK),
                                                      t), ignorenulls=True).over(upto))
              .withColumn("_prev_restart", F.last(F.when(F.col("_run_start"), t),
                                                  ignorenulls=True).over(before)))
    restarts = marked.where(F.col("_run_start"))
    shutdown = F.when(F.col("_prev_restart").isNull()
                      | (F.col("_last_shut") > F.col("_prev_restart")), F.col("_last_shut"))
    out = restarts.select("host", t.alias("restart_time"), shutdown.alias("shutdown_time"))
    return out.select(
        "host", "restart_time", "shutdown_time",
        ((F.unix_micros("restart_time") - F.unix_micros("shutdown_time")) / 1e6)
        .alias("downtime_s"),
        F.col("shutdown_time").isNull().alias("crashed")).orderBy("host", "restart_time")


def run_restart_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return restart_downtime(read_log(spark, data_dir, "text_log"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the reports above with their default parameters.

PARTS_PER_PARTITION_SQL = """
SELECT host, database, "table", partition, CAST(SUM(rows) AS BIGINT) AS rows,
       COUNT(*) AS part_count
FROM parts WHERE active = 1 AND "table" LIKE 'trips' AND database LIKE 'web' GROUP BY ALL
"""

TABLE_SUMMARY_SQL = f"""
SELECT host, database, "table", COUNT(*) AS parts, COUNT(DISTINCT partition) AS partitions,
       CAST(SUM(marks) AS BIGINT) AS marks, CAST(SUM(rows) AS BIGINT) AS rows,
       {readable_size_sql('SUM(data_compressed_bytes)')} AS compressed,
       {readable_size_sql('SUM(data_uncompressed_bytes)')} AS uncompressed,
       CASE WHEN SUM(data_uncompressed_bytes) = 0 THEN NULL ELSE
         round_even(100.0 * SUM(data_compressed_bytes) / SUM(data_uncompressed_bytes), 2) END
         AS percentage
FROM parts WHERE active = 1 GROUP BY ALL
"""

COMPRESSION_SQL = f"""
SELECT database, "table", CAST(SUM(data_compressed_bytes) AS BIGINT) AS compressed_bytes,
       CAST(SUM(data_uncompressed_bytes) AS BIGINT) AS uncompressed_bytes,
       {readable_size_sql('SUM(data_compressed_bytes)')} AS compressed,
       {readable_size_sql('SUM(data_uncompressed_bytes)')} AS uncompressed,
       CASE WHEN SUM(data_uncompressed_bytes) = 0 THEN NULL ELSE
         SUM(data_compressed_bytes) / SUM(data_uncompressed_bytes) END AS ratio
FROM parts WHERE active = 1 GROUP BY ALL
"""

STORAGE_SIZE_SQL = f"""
SELECT partition AS "group", CAST(SUM(bytes_on_disk) AS BIGINT) AS bytes,
       {readable_size_sql('SUM(bytes_on_disk)')} AS size
FROM parts WHERE active = 1 AND "table" = 'price_paid' GROUP BY 1
"""

PART_PLACEMENT_SQL = """
SELECT host, name, partition, disk_name, modification_time AT TIME ZONE 'UTC' AS modification_time
FROM parts WHERE active = 1 AND "table" = 'trips'
"""

NEW_PARTS_SQL = f"""
SELECT date_trunc('minute', event_time AT TIME ZONE 'UTC') AS minute, "table",
       COUNT(*) AS new_parts, CAST(SUM(rows) AS BIGINT) AS total_written_rows,
       {readable_size_sql('SUM(size_in_bytes)')} AS total_bytes_on_disk
FROM (SELECT DISTINCT * FROM part_log
      WHERE event_type = 'NewPart' AND event_time > {AS_OF} - INTERVAL 2 HOUR)
GROUP BY ALL
"""

TOO_MANY_PARTS_SQL = f"""
WITH c AS (SELECT host, database, "table", partition, COUNT(*) AS active_parts,
                  CAST(SUM(rows) AS BIGINT) AS active_rows
           FROM parts WHERE active = 1 GROUP BY ALL HAVING COUNT(*) >= 10),
r AS (SELECT host, database, "table", COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM part_log WHERE event_type = 'NewPart' AND error = 0
            AND event_time > {AS_OF} - INTERVAL 1 HOUR) GROUP BY ALL)
SELECT c.host, c.database, c."table", c.partition, active_parts, active_rows,
       COALESCE(r.n, 0) AS new_parts_last_hour
FROM c LEFT JOIN r ON c.host = r.host AND c.database = r.database AND c."table" = r."table"
"""

PENDING_MUTATIONS_SQL = """
SELECT host, database, "table", mutation_id, command, create_time AT TIME ZONE 'UTC' AS create_time,
       parts_to_do_names, parts_to_do, COALESCE(latest_fail_reason, '') AS latest_fail_reason
FROM mutations WHERE is_done = 0
"""

RESTARTS_SQL = """
SELECT host, event_time AT TIME ZONE 'UTC' AS event_time, message FROM text_log
WHERE thread_name = 'srv-main' AND logger_name = 'Application'
  AND event_time > TIMESTAMPTZ '2026-10-01 00:00:00+00'
  AND (contains(message, 'Shutting') OR contains(message, 'Starting'))
"""

RESTART_DOWNTIME_SQL = """
WITH t AS (SELECT DISTINCT host, event_time_microseconds AT TIME ZONE 'UTC' AS t, message
           FROM text_log WHERE thread_name = 'srv-main' AND logger_name = 'Application'),
m AS (SELECT *, contains(message, 'Starting') AS st,
             LAG(contains(message, 'Starting')) OVER (PARTITION BY host ORDER BY t, message) AS prev_st
      FROM t),
s AS (SELECT host, t FROM m WHERE st AND (prev_st IS NULL OR NOT prev_st)),
r AS (SELECT host, t AS restart_time,
             LAG(t) OVER (PARTITION BY host ORDER BY t) AS prev_restart FROM s),
d AS (SELECT r.host, r.restart_time,
             (SELECT MAX(m.t) FROM m WHERE m.host = r.host AND contains(m.message, 'Shutting')
                AND m.t < r.restart_time AND (r.prev_restart IS NULL OR m.t > r.prev_restart))
               AS shutdown_time
      FROM r)
SELECT host, restart_time, shutdown_time,
       epoch(restart_time) - epoch(shutdown_time) AS downtime_s, shutdown_time IS NULL AS crashed
FROM d
"""

_ETA = "(elapsed / progress - elapsed)"
_S = f"CAST(FLOOR({_ETA}) AS BIGINT)"


def _part(n: str, unit: str) -> str:
    return (f"CASE WHEN {n} <> 0 THEN CAST({n} AS VARCHAR) || ' {unit}' || "
            f"CASE WHEN {n} = 1 THEN '' ELSE 's' END END")


_PARTS = ("list_filter([" + ", ".join([
    _part(f"({_S} // 86400)", "day"), _part(f"(({_S} % 86400) // 3600)", "hour"),
    _part(f"(({_S} % 3600) // 60)", "minute"), _part(f"({_S} % 60)", "second")]) +
    "], lambda x: x IS NOT NULL)")

MERGE_ETA_SQL = f"""
SELECT host, database, "table", round_even(elapsed, 0) AS time, round_even(progress, 4) AS percent,
       CASE WHEN progress = 0 THEN NULL ELSE {_ETA} END AS eta_seconds,
       CASE WHEN progress = 0 THEN NULL
            WHEN len({_PARTS}) = 0 THEN '0 seconds'
            WHEN len({_PARTS}) = 1 THEN {_PARTS}[1]
            ELSE array_to_string({_PARTS}[1:len({_PARTS}) - 1], ', ') || ' and ' || {_PARTS}[-1]
       END AS eta,
       num_parts, result_part_name
FROM merges
"""

PART_LINEAGE_SQL = """
WITH RECURSIVE ev AS (SELECT DISTINCT * FROM part_log),
m AS (SELECT DISTINCT host, database, "table", part_name, merged_from FROM ev
      WHERE event_type = 'MergeParts'),
src AS (SELECT DISTINCT host, database, "table", unnest(merged_from) AS name FROM m),
finals AS (SELECT DISTINCT host, database, "table", part_name FROM m
           WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.host = m.host AND src.database = m.database
                             AND src."table" = m."table" AND src.name = m.part_name)),
walk(host, database, "table", part_name, name) AS (
  SELECT host, database, "table", part_name, part_name FROM finals
  UNION
  SELECT w.host, w.database, w."table", w.part_name, unnest(m.merged_from)
  FROM walk w JOIN m ON m.host = w.host AND m.database = w.database AND m."table" = w."table"
                     AND m.part_name = w.name),
leaves AS (SELECT DISTINCT * FROM walk w WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.host = w.host AND m.database = w.database AND m."table" = w."table"
                  AND m.part_name = w.name)),
ins AS (SELECT host, database, "table", part_name AS name, MIN(event_time) AS t0, MAX(event_time) AS t1
        FROM ev WHERE event_type = 'NewPart' AND error = 0 GROUP BY ALL)
SELECT f.host, f.database, f."table", f.part_name, COUNT(l.name) AS leaf_parts,
       MIN(i.t0) AT TIME ZONE 'UTC' AS first_insert, MAX(i.t1) AT TIME ZONE 'UTC' AS last_insert
FROM finals f LEFT JOIN leaves l USING (host, database, "table", part_name)
LEFT JOIN ins i ON i.host = l.host AND i.database = l.database AND i."table" = l."table"
               AND i.name = l.name
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Daily growth and merge activity per table


def table_growth_by_day(part_log: DataFrame) -> DataFrame:
    """Per table and UTC day: parts inserted, rows and bytes they wrote,
    failed inserts, merges and removed parts.  Exact repeat rows count once."""
    ev = part_log.distinct()
    ok_insert = (F.col("event_type") == "NewPart") & (F.col("error") == 0)
    return (ev.groupBy("database", "table", F.to_date("event_time").alias("day"))
            .agg(F.count_if(ok_insert).alias("new_parts"),
                 F.coalesce(F.sum(F.when(ok_insert, F.col("rows"))), F.lit(0)).alias("rows_written"),
                 F.coalesce(F.sum(F.when(ok_insert, F.col("size_in_bytes"))), F.lit(0))
                 .alias("bytes_written"),
                 F.count_if((F.col("event_type") == "NewPart") & (F.col("error") != 0))
                 .alias("failed_inserts"),
                 F.count_if(F.col("event_type") == "MergeParts").alias("merges"),
                 F.count_if(F.col("event_type") == "RemovePart").alias("removed_parts")))


def run_table_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_growth_by_day(read_log(spark, data_dir, "part_log"))


TABLE_GROWTH_BY_DAY_SQL = """
SELECT database, "table", CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) FILTER (WHERE event_type = 'NewPart' AND error = 0) AS new_parts,
       CAST(COALESCE(SUM(rows) FILTER (WHERE event_type = 'NewPart' AND error = 0), 0) AS BIGINT)
         AS rows_written,
       CAST(COALESCE(SUM(size_in_bytes) FILTER (WHERE event_type = 'NewPart' AND error = 0), 0)
         AS BIGINT) AS bytes_written,
       COUNT(*) FILTER (WHERE event_type = 'NewPart' AND error <> 0) AS failed_inserts,
       COUNT(*) FILTER (WHERE event_type = 'MergeParts') AS merges,
       COUNT(*) FILTER (WHERE event_type = 'RemovePart') AS removed_parts
FROM (SELECT DISTINCT * FROM part_log) GROUP BY ALL
"""
