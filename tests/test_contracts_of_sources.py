"""What readers and reports promise about odd input.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, DoubleType, LongType, StringType, StructField, StructType

from olapkit.functions.text import fold_case
from olapkit.plans.query_log_reports import report_pattern_by_tables, report_query_audit
from olapkit.plans.storage_reports import running_queries
from olapkit.sources.tables import scan_table
from olapkit.streaming.file_mirror import FileMirror
from tests.test_streaming import fresh


def test_scan_refuses_narrower_missing_and_differing_columns(spark):
    declared = StructType([StructField("a", LongType()), StructField("b", StringType())])
    stored = {"good": "1L as a, 'x' as b, 2 as more", "narrow": "1 as a, 'x' as b", "missing": "1L as a"}
    paths = {name: fresh("scan") + "/t" for name in stored}
    for name, columns in stored.items():
        spark.range(1).selectExpr(*columns.split(", ")).write.parquet(paths[name])
    assert scan_table(spark, paths["good"], declared).collect() == [(1, "x")]
    for name in ("narrow", "missing"):
        with pytest.raises(ValueError):
            scan_table(spark, paths[name], declared)


def test_case_folding_joins_what_differs_in_case_only(spark):
    # Unicode 16 added a pair of letters at 0x1C89 that Java may not know yet.
    letters = [chr(c) for c in range(0x20, 0x3000) if c not in (0x1C89, 0x1C8A)]
    rows = spark.createDataFrame([(c,) for c in letters], "c string").select("c", fold_case("c").alias("f")).collect()
    groups, expected = defaultdict(set), defaultdict(set)
    for r in rows:
        groups[r["f"]].add(r["c"])
        expected[r["c"].casefold()].add(r["c"])
    different = {frozenset(g) for g in expected.values()} ^ {frozenset(g) for g in groups.values()}
    assert not different, different


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "query_id string, type string, event_time timestamp, query string").withColumns({
        "query_start_time": F.col("event_time"), "host": F.lit("h"), "user": F.lit("u"), "memory_usage": F.lit(1),
        "normalized_query_hash": F.lit(1), "projections": F.array(F.lit("p")), "Settings": F.create_map(F.lit("a"), F.lit("b"))})


def test_queries_are_found_by_folded_prefix_and_run_for_days(spark):
    now = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
    log = log_rows(spark, [("old", "QueryStart", now - dt.timedelta(days=9), "ſelect 1"),
                           ("done", "QueryStart", now - dt.timedelta(days=2), "x"),
                           ("done", "QueryFinish", now, "SELECT 2"), ("long", "QueryFinish", now, "ſelect 3")])
    assert [r["query_id"] for r in running_queries(log, now).collect()] == ["old"]
    assert running_queries(log, now, dt.timedelta(days=1)).count() == 0
    assert {r["query_id"] for r in report_query_audit(log, prefix="sElect").collect()} == {"done", "long"}


def test_files_without_rows_are_logged_once(spark):
    folder, schema = fresh("mirror"), StructType([StructField("id", LongType())])
    rows = spark.range(3).coalesce(1)
    rows.write.parquet(f"{folder}/one")
    rows.limit(0).coalesce(1).write.parquet(f"{folder}/none")
    mirror = FileMirror(spark, fresh("mirror-out"), schema)
    for _ in range(2):
        mirror.start(mirror.source(folder, "*.parquet", 1)).awaitTermination()
    assert sorted(r["rows_processed"] for r in mirror.ingest_log().collect()) == [0, 3]
    assert sorted(r["id"] for r in mirror.table().collect()) == [0, 1, 2]


def test_pattern_ignores_case_and_keeps_its_wildcards(spark):
    texts = ["SELECT a FROM t FINAL", "select a from t \ufb01nal", "select \u017fum(a)", "select a from t"]
    start = dt.datetime(2026, 10, 14, 8)
    log = log_rows(spark, [(str(i), "QueryFinish", start, text) for i, text in enumerate(texts)]).withColumns({
        "event_date": F.to_date("event_time"), "query_kind": F.lit("Select"), "tables": F.array(F.concat(F.lit("t"), "query_id"))})
    found = {p: [r["tables"] for r in report_pattern_by_tables(log, p).collect()] for p in ("%final", "%S_M(%", "FINAL")}
    assert found == {"%final": [["t0"], ["t1"]], "%S_M(%": [["t2"]], "FINAL": []}
