"""Column functions against hand-worked values, including edge rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from olapkit.functions import (array_at, has_token, map_value, normalize_query_text,
                               parse_datetime_best_effort,
                               recode, time_bucket)
from olapkit.functions.maps import parse_map_text
from olapkit.plans.access_logs import parse_access_lines


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_has_token_is_whole_token_and_case_sensitive(spark):
    texts = ["(MEMORY_LIMIT_EXCEEDED)", "MEMORY", "Memory", "MEMORYLESS", "x MEMORY y",
             "é MEMORY", None, ""]
    got = one_col(spark, texts, "string", lambda c: has_token(c, "MEMORY"))
    assert got == [True, True, False, False, True, True, False, False]


def test_normalize_query_text(spark):
    got = one_col(spark, [
        "SELECT * FROM t WHERE a = 'x''y' AND b IN (1, 2.5, 3e4)",
        "select  a1,\n b  from t where c = 'it\\'s'",
        "SELECT x FROM t2 WHERE id = 42",
    ], "string", normalize_query_text)
    assert got == ["SELECT * FROM t WHERE a = ? AND b IN (?..)",
                   "select a1, b from t where c = ?",
                   "SELECT x FROM t2 WHERE id = ?"]


def test_normalize_query_text_long_text(spark):
    # A long literal must not exhaust the regex engine's stack.
    long_query = "INSERT INTO t VALUES ('" + "a" * 200_000 + "')"
    assert one_col(spark, [long_query], "string", normalize_query_text) == [
        "INSERT INTO t VALUES (?..)"]


def test_map_value_and_array_at(spark):
    df = spark.createDataFrame([({"a": 5}, [1, 2, 3]), (None, []), ({"b": 1}, None)],
                               "m map<string,bigint>, arr array<bigint>")
    rows = df.select(map_value("m", "a").alias("a"), array_at("arr", 1).alias("first"),
                     array_at("arr", -1).alias("last"), array_at("arr", 0, 0).alias("zero"),
                     array_at("arr", 9, -1).alias("far")).collect()
    assert [tuple(r) for r in rows] == [(5, 1, 3, 0, -1), (0, None, None, 0, -1),
                                        (0, None, None, 0, -1)]


def test_recode_passes_unknown_codes(spark):
    got = one_col(spark, ["T", "S", "x", None], "string",
                  lambda c: recode(c, {"T": "terraced", "S": "semi-detached"}))
    assert got == ["terraced", "semi-detached", "x", None]


def test_time_bucket_is_epoch_aligned(spark):
    ts = dt.datetime(2026, 10, 3, 14, 27, 59, 999999, tzinfo=dt.timezone.utc)
    got = one_col(spark, [ts], "timestamp", lambda c: time_bucket(c, 600))
    assert got == [dt.datetime(2026, 10, 3, 14, 20)]


def test_parse_datetime_best_effort(spark):
    got = one_col(spark, ["2020-05-16 23:55:44", "2020-05-16", "05/16/2020", "junk"],
                  "string", parse_datetime_best_effort)
    assert got == [dt.datetime(2020, 5, 16, 23, 55, 44), dt.datetime(2020, 5, 16),
                   dt.datetime(2020, 5, 16), None]


def test_parse_map_text_unescapes(spark):
    got = one_col(spark, ["{'a':'1','b':'it\\'s'}", "{}", "nonsense"], "string", parse_map_text)
    assert got == [{"a": "1", "b": "it's"}, {}, None]


def test_control_characters_survive_in_log_lines_and_map_text(spark):
    # Deliberately odd made-up text.
    line = '10.1.1.1 - - [02/Nov/2023:08:15:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent\u0001x"'
    df = spark.createDataFrame([(line,), (line + "\r",)], "line string")
    assert [r["browser"] for r in parse_access_lines(df).collect()] == ["agent\u0001x"]
    text = spark.createDataFrame([("{'a':'one\ntwo\t','b':'2'}",)], "m string")
    assert text.select(parse_map_text("m").alias("m")).first()["m"] == {"a": "one\ntwo\t", "b": "2"}
