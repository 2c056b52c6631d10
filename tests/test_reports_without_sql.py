"""Queries with no exact SQL statement: approximate answers within their
bounds, learned ones against their baselines, and brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
from pyspark.sql import functions as F

from olapkit.plans import ml
from olapkit.plans import query_log_reports as qlr
from olapkit.plans.common import read_log

UTC = dt.timezone.utc


def finished_events(spark, data_dir):
    log = read_log(spark, data_dir)
    return log.where(F.col("type") == "QueryFinish").dropDuplicates(["query_id", "type"])


def test_approx_latency_quantiles_within_rank_error(spark, sf001):
    got = qlr.run_approx_latency_quantiles(spark, sf001).collect()
    groups = {}
    for r in finished_events(spark, sf001).select(
            "normalized_query_hash", "event_date", "query_duration_ms").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        values = np.sort(groups[(r["normalized_query_hash"], r["day"])])
        n = len(values)
        assert r["runs"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            below = np.sum(values < v) / n
            at_or_below = np.sum(values <= v) / n
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_approx_distinct_queries_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in read_log(spark, sf001).groupBy("event_date")
             .agg(F.count_distinct("initial_query_id")).collect()}
    for r in qlr.run_approx_distinct_queries(spark, sf001).collect():
        assert abs(r["approx_queries"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_approx_top_fingerprints_bounds(spark, sf001):
    events = finished_events(spark, sf001)
    n = events.count()
    exact = {r[0]: r[1] for r in events.groupBy("normalized_query_hash").count().collect()}
    got = {r[0]: r[1] for r in qlr.run_approx_top_fingerprints(spark, sf001).collect()}
    assert len(got) <= 20
    assert {h for h, c in exact.items() if c > n / 20} <= set(got)
    assert all(abs(c - exact[h]) <= 0.005 * n for h, c in got.items())


SQL_LITERAL = re.compile(r"'(?:[^'\\]|\\.|'')*'")
NUMBER = re.compile(r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
LIST = re.compile(r"\(\s*\?(?:\s*,\s*\?)*\s*\)")


def brute_normalize(q: str) -> str:
    q = SQL_LITERAL.sub("?", q)
    q = NUMBER.sub("?", q)
    q = LIST.sub("(?..)", q)
    return re.sub(r"\s+", " ", q).strip()


def test_query_fingerprint_matches_python(spark, sf0001):
    events = read_log(spark, sf0001).dropDuplicates(["query_id", "type"]).select(
        "query", "normalized_query_hash").collect()
    expected = {}
    for q, h in events:
        key = brute_normalize(q)
        expected.setdefault(key, [0, set()])
        expected[key][0] += 1
        expected[key][1].add(h)
    got = {r[0]: (r[1], r[2]) for r in qlr.run_query_fingerprint(spark, sf0001).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_latency_trend_matches_brute_force(spark, sf001):
    as_of = dt.datetime(2026, 10, 15, tzinfo=UTC)
    log = read_log(spark, sf001).where(
        (F.col("event_date") >= F.lit(dt.date(2026, 10, 13)))
        & ~F.col("user").isin("monitoring-internal", "operator-internal")
    ).dropDuplicates(["query_id", "type"]).select(
        "normalized_query_hash", "event_time", "query_duration_ms").collect()
    per = {}
    for h, t, d in log:
        b = int(t.replace(tzinfo=UTC).timestamp()) // 600 * 600
        per.setdefault(h, {}).setdefault(b, []).append(d)
    expected = {}
    for h, buckets in per.items():
        qs = {b: sorted(v)[max(math.ceil(0.9 * len(v)), 1) - 1] for b, v in buckets.items()}
        expected[h] = (sum(len(v) for v in buckets.values()), float(np.percentile(list(qs.values()), 50)))
    got = qlr.report_latency_trend(read_log(spark, sf001), as_of).collect()
    keep = sorted(((c, h) for h, (c, m) in expected.items() if m > 5), key=lambda x: (-x[0], x[1]))
    assert [r["normalized_query_hash"] for r in got] == [h for _, h in keep[:100]]
    for r in got:
        assert r["cnt"] == expected[r["normalized_query_hash"]][0]
        assert math.isclose(r["median_q"], expected[r["normalized_query_hash"]][1])
        assert len(r["bar_q"]) == 100 and len(r["bar_c"]) == 100
        assert len(r["sample_query"]) <= 100 and "  " not in r["sample_query"]


def test_forecast_beats_same_hour_yesterday(spark, sf001):
    log = read_log(spark, sf001)
    predicted = {r["hour"]: r["predicted"] for r in ml.forecast_query_load(log).collect()}
    assert len(predicted) == 72 and min(predicted.values()) >= 0
    actual = {r["hour"]: r["n"] for r in ml.hourly_series(
        log, dt.datetime(2026, 10, 11, tzinfo=UTC), dt.datetime(2026, 10, 15, tzinfo=UTC)).collect()}
    mae = np.mean([abs(predicted[h] - actual[h]) for h in predicted])
    base = np.mean([abs(actual[h - dt.timedelta(days=(h.date() - dt.date(2026, 10, 11)).days)]
                        - actual[h]) for h in predicted])
    assert mae < base


def test_failure_risk_beats_constant(spark, sf001):
    log = read_log(spark, sf001)
    scored = ml.predict_query_failure(log).join(ml.failure_examples(log), ["query_id", "type"])
    rows = scored.select("p_fail", "failed").collect()
    rate = ml.failure_examples(log).where(F.col("event_date") < F.lit(dt.date(2026, 10, 12))) \
        .agg(F.avg("failed")).first()[0]
    assert all(0 <= r["p_fail"] <= 1 for r in rows)
    loss = -np.mean([math.log(r["p_fail"]) if r["failed"] else math.log(1 - r["p_fail"])
                     for r in rows])
    constant = -np.mean([math.log(rate) if r["failed"] else math.log(1 - rate) for r in rows])
    assert loss < constant
