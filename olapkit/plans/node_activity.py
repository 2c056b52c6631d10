"""What the nodes of a cluster were busy with: runs at once, processor time, runs before a restart,
where distributed failures began, and partitions whose merges fall behind."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from olapkit.functions.collections import map_value
from olapkit.plans.common import events, read_log
from olapkit.plans.query_log_reports import SYSTEM_TIME, USER_TIME
from olapkit.plans.sqltext import event_once
from olapkit.plans.storage_reports import RESTART_DOWNTIME_SQL, restart_downtime
from olapkit.sources.tables import read_table

#: Types of the row written when a query that had started ends.
RUN_TYPES = ["QueryFinish", "ExceptionWhileProcessing"]
FAILURE_TYPES = ["ExceptionBeforeStart", "ExceptionWhileProcessing"]


def peak_query_concurrency(query_log: DataFrame) -> DataFrame:
    """Per node and hour with a running query: the most queries at one instant and the most memory they
    held together.  A run lasts from its start to its end, both included.

    Starts and ends become changes of two running totals.  Each minute is summed up by itself and only
    the minutes are put in order per node, so a busy node's runs are spread over many tasks."""
    ended = events(query_log.where(F.col("type").isin(RUN_TYPES)),
                   ["host", "event_time_microseconds", "query_duration_ms", "memory_usage"])
    end = F.unix_micros("event_time_microseconds")
    runs = ended.select("host", (end - F.col("query_duration_ms") * 1000).alias("start"), end.alias("end"),
                        F.col("memory_usage").alias("memory"))
    hour, minute = 3_600_000_000, 60_000_000
    # A change of nothing at the start of each hour touched: there a total may come from earlier hours.
    first, last = (F.floor(F.col(c) / hour) for c in ("start", "end"))
    hours = runs.select("host", F.explode(F.sequence(first, last)).alias("hour")).distinct()
    changes = (runs.select("host", F.col("start").alias("at"), F.lit(1).alias("queries"), "memory")
        .union(runs.select("host", F.col("end") + 1, F.lit(-1), -F.col("memory")))
        .union(hours.select("host", F.col("hour") * hour, F.lit(0), F.lit(0))))
    instants = (changes.groupBy("host", "at").agg(F.sum("queries").alias("queries"), F.sum("memory").alias("memory"))
                .withColumn("minute", F.floor(F.col("at") / minute)))
    within = Window.partitionBy("host", "minute").orderBy("at")
    totals = {c: F.sum(c).over(within) for c in ("queries", "memory")}
    minutes = (instants.select("host", "minute", "queries", "memory", *(t.alias(f"{c}_here") for c, t in totals.items()))
               .groupBy("host", "minute").agg(*[f(c).alias(n) for c in totals for f, c, n in (
                   (F.sum, c, c), (F.max, f"{c}_here", f"{c}_top"))]))
    before = Window.partitionBy("host").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    tops = minutes.select("host", F.floor(F.col("minute") / 60).alias("hour"), *[
        (F.col(f"{c}_top") + F.coalesce(F.sum(c).over(before), F.lit(0))).alias(c) for c in totals])
    return (tops.groupBy("host", "hour").agg(F.max("queries").alias("peak_queries"), F.max("memory").alias("peak_memory"))
            .where("peak_queries > 0")
            .select("host", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "peak_queries", "peak_memory"))


def run_peak_query_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_query_concurrency(read_log(spark, data_dir))


def queries_before_restart(text_log: DataFrame, query_log: DataFrame,
                           window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per restart of a node, the runs that were active there within ``window`` before it went down, or
    have no end on record.  Runs from before the restart preceding it do not count.

    Runs are found from narrow columns; statement texts are read for those found only."""
    back = Window.partitionBy("host").orderBy("restart_time")
    restarts = restart_downtime(text_log).select(
        F.col("host").alias("node"), "restart_time", "crashed", F.lag("restart_time").over(back).alias("previous"),
        F.coalesce("shutdown_time", "restart_time").alias("down"))
    runs = query_log.groupBy("host", "query_id").agg(
        F.min("query_start_time").alias("started"),
        F.max(F.when(F.col("type") != "QueryStart", F.col("event_time_microseconds"))).alias("ended"),
        F.max("memory_usage").alias("memory_usage"))
    active = ((F.col("started") < F.col("down"))
              & (F.col("previous").isNull() | (F.col("started") >= F.col("previous")))
              & (F.col("ended").isNull() | (F.col("ended") >= F.col("down") - F.lit(window))))
    found = runs.join(restarts, (F.col("host") == F.col("node")) & active)
    texts = (query_log.select("host", "query_id", "user", "query")
             .join(found.select("host", "query_id"), ["host", "query_id"], "left_semi")
             .groupBy("host", "query_id").agg(F.min("user").alias("user"), F.min("query").alias("query")))
    return found.join(texts, ["host", "query_id"]).select(
        "host", "restart_time", "crashed", "query_id", "user", "query", "started", "ended", "memory_usage")


def run_queries_before_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries_before_restart(read_log(spark, data_dir, "text_log"), read_log(spark, data_dir))


def trace_failure_origin(query_log: DataFrame) -> DataFrame:
    """Per initial query with failures on any node: how many, whether the initial query failed itself,
    and time, node and error of the first one."""
    copied = ["event_time_microseconds", "query_id", "type", "host", "exception_code", "exception"]
    failures = events(query_log.where(F.col("type").isin(FAILURE_TYPES)),
                      [*copied, "is_initial_query", "initial_query_id"])
    initial = F.col("is_initial_query") == 1
    return (failures.groupBy(F.when(initial, F.col("query_id")).otherwise(F.col("initial_query_id")).alias("initial_query_id"))
            .agg(F.count("*").alias("failures"), F.max(F.coalesce(initial, F.lit(False))).alias("initial_failed"),
                 F.min(F.struct(*copied)).alias("first"))
            .select("initial_query_id", "failures", "initial_failed",
                    F.col("first.event_time_microseconds").alias("failed_at"), F.col("first.host").alias("origin_host"),
                    F.col("first.query_id").alias("origin_query_id"), "first.exception_code", "first.exception"))


def run_trace_failure_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_failure_origin(read_log(spark, data_dir))


def host_cpu_by_hour(log: DataFrame, older_log: DataFrame) -> DataFrame:
    """Processor time of finished and failed runs per node and hour, over two layouts of the log.

    ``log`` holds its counters in the map ``ProfileEvents``, ``older_log`` in two arrays, ``counter_names``
    and ``counter_values``.  A counter that is absent counts as 0."""
    kept = ["query_id", "type", "host", "event_time"]

    def listed(name: str) -> F.Column:
        return F.coalesce(F.get("counter_values", (F.array_position("counter_names", name) - 1).cast("int")), F.lit(0))

    def rows(table: DataFrame, counter) -> DataFrame:
        return (table.where(F.col("type").isin(RUN_TYPES))
                .select(*kept, counter(USER_TIME).alias("user_us"), counter(SYSTEM_TIME).alias("system_us")))

    both = rows(log, lambda name: map_value("ProfileEvents", name, 0)).union(rows(older_log, listed))
    return (both.dropDuplicates(["query_id", "type"])
            .groupBy("host", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count("*").alias("queries"), F.sum("user_us").alias("user_cpu_us"),
                 F.sum("system_us").alias("system_cpu_us")))


def merge_backlog_by_partition(parts: DataFrame, merges: DataFrame, mutations: DataFrame) -> DataFrame:
    """Partitions ranked by active parts, then by parts that await a mutation; equal ones share a rank.

    The rank comes from the number of partitions with each pair of figures, so the partitions are
    never put in order in one task."""
    table = ["host", "database", "table"]
    waiting = (mutations.where("is_done = 0").select(*table, F.explode("parts_to_do_names").alias("name"))
               .where("name is not null").distinct())
    figures = ["active_parts", "running_merges", "merging_parts", "mutation_parts"]

    def rows(source: DataFrame, name: str, **values: F.Column | int) -> DataFrame:
        return source.select(*table, F.substring_index(name, "_", 1).alias("partition_id"),
                             *[F.lit(values.get(f, 0)).cast("long").alias(f) for f in figures])

    each = (rows(parts.where("active = 1"), "name", active_parts=1)
            .union(rows(merges.where("is_mutation = 0"), "result_part_name", running_merges=1,
                        merging_parts=F.col("num_parts")))
            .union(rows(waiting, "name", mutation_parts=1)))
    backlog = each.groupBy(*table, "partition_id").agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in figures])
    pair = ["active_parts", "mutation_parts"]
    worse = Window.orderBy(*map(F.desc, pair)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = backlog.groupBy(*pair).count().select(
        *pair, (F.coalesce(F.sum("count").over(worse), F.lit(0)) + 1).alias("backlog_rank"))
    return backlog.join(ranks, pair).select(*table, "partition_id", *figures, "backlog_rank")


def run_merge_backlog_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_backlog_by_partition(*(read_table(spark, data_dir, t) for t in ("parts", "merges", "mutations")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_RUN = "type IN ('QueryFinish', 'ExceptionWhileProcessing')"

PEAK_CONCURRENCY_SQL = f"""
WITH r AS (SELECT host, event_time_microseconds AT TIME ZONE 'UTC' AS e, memory_usage AS m,
                  event_time_microseconds AT TIME ZONE 'UTC' - to_milliseconds(query_duration_ms) AS s
           FROM {event_once(_RUN)}),
p AS (SELECT host, s AS t FROM r UNION
      SELECT host, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) FROM r),
a AS (SELECT p.host, p.t, COUNT(*) AS n, SUM(m) AS m
      FROM p JOIN r ON r.host = p.host AND r.s <= p.t AND p.t <= r.e GROUP BY ALL)
SELECT host, date_trunc('hour', t) AS hour, MAX(n) AS peak_queries, CAST(MAX(m) AS BIGINT) AS peak_memory
FROM a GROUP BY ALL
"""

QUERIES_BEFORE_RESTART_SQL = f"""
WITH d AS (SELECT host, restart_time, crashed, coalesce(shutdown_time, restart_time) AS down,
                  LAG(restart_time) OVER (PARTITION BY host ORDER BY restart_time) AS previous
           FROM ({RESTART_DOWNTIME_SQL})),
r AS (SELECT host, query_id, MIN("user") AS "user", MIN(query) AS query,
             MIN(query_start_time) AT TIME ZONE 'UTC' AS started,
             MAX(event_time_microseconds) FILTER (WHERE type <> 'QueryStart') AT TIME ZONE 'UTC' AS ended,
             MAX(memory_usage) AS memory_usage
      FROM query_log GROUP BY ALL)
SELECT host, restart_time, crashed, query_id, "user", query, started, ended, memory_usage
FROM d JOIN r USING (host)
WHERE started < down AND (previous IS NULL OR started >= previous)
  AND (ended IS NULL OR ended >= down - INTERVAL 1 HOUR)
"""

FAILURE_ORIGIN_SQL = f"""
WITH f AS (SELECT *, CASE WHEN is_initial_query = 1 THEN query_id ELSE initial_query_id END AS i
           FROM {event_once("type IN ('ExceptionBeforeStart', 'ExceptionWhileProcessing')")})
SELECT i AS initial_query_id, COUNT(*) OVER w AS failures, bool_or(is_initial_query = 1) OVER w AS initial_failed,
       event_time_microseconds AT TIME ZONE 'UTC' AS failed_at, host AS origin_host,
       query_id AS origin_query_id, exception_code, exception
FROM f WINDOW w AS (PARTITION BY i)
QUALIFY ROW_NUMBER() OVER (PARTITION BY i ORDER BY event_time_microseconds, query_id, type) = 1
"""

HOST_CPU_SQL = f"""
SELECT host, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour, COUNT(*) AS queries,
       CAST(SUM(COALESCE(ProfileEvents['{USER_TIME}'], 0)) AS BIGINT) AS user_cpu_us,
       CAST(SUM(COALESCE(ProfileEvents['{SYSTEM_TIME}'], 0)) AS BIGINT) AS system_cpu_us
FROM {event_once(_RUN)} GROUP BY ALL
"""

MERGE_BACKLOG_SQL = """
WITH u AS (
  SELECT host, database, "table", name, 1 AS a, 0 AS r, 0 AS m, 0 AS w FROM parts WHERE active = 1
  UNION ALL SELECT host, database, "table", result_part_name, 0, 1, num_parts, 0 FROM merges WHERE is_mutation = 0
  UNION ALL SELECT DISTINCT host, database, "table", name, 0, 0, 0, 1
  FROM (SELECT *, unnest(parts_to_do_names) AS name FROM mutations WHERE is_done = 0) WHERE name IS NOT NULL),
g AS (SELECT host, database, "table", split_part(name, '_', 1) AS partition_id,
             CAST(SUM(a) AS BIGINT) AS active_parts, CAST(SUM(r) AS BIGINT) AS running_merges,
             CAST(SUM(m) AS BIGINT) AS merging_parts, CAST(SUM(w) AS BIGINT) AS mutation_parts FROM u GROUP BY ALL)
SELECT *, RANK() OVER (ORDER BY active_parts DESC, mutation_parts DESC) AS backlog_rank FROM g
"""
