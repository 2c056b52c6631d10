"""Percentiles and distinct counts by period, read from hourly sketches of a stream in several batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from olapkit.plans import period_rollups, streams
from olapkit.plans.access_logs import parse_access_lines
from olapkit.sources.tables import read_table
from tests.test_streaming import fresh, land


def with_periods(rows, time):
    periods = [F.struct(F.lit(p).alias("period"), F.date_trunc(p, time).alias("period_start"))
               for p in ("hour", "day", "month")]
    return rows.select("*", F.explode(F.array(*periods)).alias("at")).select("*", "at.*")


def run_twice(job, spark, folder, name):
    """Drains the stream, stopping half-way, with compaction in between."""
    stream = streams.table_stream(spark, folder, name, max_files_per_trigger=1)
    job.start(stream).awaitTermination()
    job.compact(job.levels[0].name, 1)
    job.start(stream).awaitTermination()


def test_latency_of_longer_periods_stays_within_its_rank_error(spark, sf001):
    log = read_table(spark, sf001, "query_log")
    folder = fresh("latency")
    land(log, f"{folder}/query_log.parquet", 4, "query_duration_ms")
    land(log.limit(500), f"{folder}/query_log.parquet", 1, "query_id")
    job = period_rollups.latency_rollup(spark, fresh("latency-out"), compact_every=2)
    run_twice(job, spark, folder, "query_log")
    found = period_rollups.latency_by_period(job).cache()
    once = log.where("type = 'QueryFinish'").dropDuplicates(["query_id", "type"])
    exact = with_periods(once, "event_time").join(found, ["host", "period", "period_start"])
    shares = exact.groupBy("host", "period", "period_start", "runs").agg(F.count("*").alias("n"), *(
        F.avg((F.col("query_duration_ms") <= F.col(p)).cast("int")).alias(f"{p}_upto") for p in ("p50", "p90", "p99")), *(
        F.avg((F.col("query_duration_ms") < F.col(p)).cast("int")).alias(f"{p}_below") for p in ("p50", "p90", "p99")))
    rows = shares.collect()
    assert len(rows) == found.count() > 100
    for r in rows:
        assert r["n"] == r["runs"]
        for p in (50, 90, 99):
            assert r[f"p{p}_below"] <= p / 100 + 0.01 and r[f"p{p}_upto"] >= p / 100 - 0.01


def test_visitors_count_once_in_every_period(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    folder = fresh("visitors")
    land(lines, f"{folder}/access_lines.parquet", 5, "line_number")
    job = period_rollups.visitor_rollup(spark, fresh("visitors-out"))
    run_twice(job, spark, folder, "access_lines")
    found = {(r["period"], r["period_start"]): r for r in period_rollups.visitors_by_period(job).collect()}
    exact = (with_periods(parse_access_lines(lines), "date").groupBy("period", "period_start")
             .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("visitors")).collect())
    assert len(exact) == len(found)
    for r in exact:
        own = found[r["period"], r["period_start"]]
        assert own["requests"] == r["requests"] and abs(own["visitors"] - r["visitors"]) <= 0.05 * r["visitors"]
