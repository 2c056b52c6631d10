"""Operators against small hand-built inputs and brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from olapkit.operators.aggregates import exact_quantiles, sparkbar, value_range
from olapkit.operators.graph import walk_to_root
from olapkit.operators.lookup import RefreshingDictionary, dict_get, dict_join
from olapkit.operators.merge import (aggregating_final, cdc_apply, collapsing_compact,
                                     collapsing_final, replacing_final, summing_final)
from olapkit.plans.storage_reports import part_lineage


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# ---------------------------------------------------------------------------
# Merge policies


def test_replacing_keeps_latest_insert(spark):
    df = spark.createDataFrame([
        (7, "garden", 31, 1), (9, "kitchen", 4, 1), (7, "garden", 28, 2),
        (8, "cellar", 12, 2), (8, "cellar", 15, 5), (None, "attic", 1, 3)],
        "id bigint, room string, lamps bigint, seq int")
    out = replacing_final(df, "id", "seq")
    assert rows(out, "id", "room", "lamps") == [(7, "garden", 28), (8, "cellar", 15),
                                                (9, "kitchen", 4)]


def test_summing_sums_per_key_and_keeps_zero_sums(spark):
    df = spark.createDataFrame([(4, 10), (9, -2), (4, 7), (5, 6), (5, -6)], "key bigint, value bigint")
    assert rows(summing_final(df, "key", ["value"]), "key", "value") == [(4, 17), (5, 0), (9, -2)]
    assert rows(summing_final(df, "key", ["value"], drop_zero=True), "key", "value") == [
        (4, 17), (9, -2)]


MESSAGES = [
    (11, dt.date(2025, 2, 1), "packed", 1, 1),
    (12, dt.date(2025, 2, 1), "packed", 1, 2),
    (13, dt.date(2025, 2, 2), "paid", 1, 3),
    (12, dt.date(2025, 2, 3), "sent", 1, 4),
    # A cancel row that carries only the key, other columns at defaults.
    (13, dt.date(1970, 1, 1), "", -1, 5),
]


def test_collapsing_accepts_updates_without_cancel_and_key_only_cancels(spark):
    df = spark.createDataFrame(MESSAGES, "id bigint, day date, message string, sign int, seq int")
    out = collapsing_final(df, "id", "sign", "seq", ["day", "message"])
    assert rows(out, "id", "day", "message") == [(11, dt.date(2025, 2, 1), "packed"),
                                                 (12, dt.date(2025, 2, 3), "sent")]


def test_collapsing_compaction_then_more_rows_equals_merging_everything(spark):
    schema = "id bigint, day date, message string, sign int, seq int"
    later = [(11, dt.date(1970, 1, 1), "", -1, 6), (14, dt.date(2025, 2, 4), "paid", 1, 7),
             (14, dt.date(1970, 1, 1), "", -1, 8), (14, dt.date(2025, 2, 5), "packed", 1, 9)]
    everything = spark.createDataFrame(MESSAGES + later, schema)
    direct = collapsing_final(everything, "id", "sign", "seq", ["day", "message"])
    compacted = collapsing_compact(spark.createDataFrame(MESSAGES, schema), "id", "sign", "seq",
                                   ["day", "message"])
    merged = compacted.unionByName(
        spark.createDataFrame(later, schema).withColumn("_weight", F.lit(1).cast("long")),
        allowMissingColumns=True)
    via_compaction = collapsing_final(merged, "id", "sign", "seq", ["day", "message"],
                                      weight="_weight")
    assert rows(via_compaction, "id", "day", "message") == rows(direct, "id", "day", "message")
    assert rows(direct, "id") == [(12,), (14,)]


def test_aggregating_merges_partial_states(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 9), ("b", 4, 1)], "k string, s bigint, m bigint")
    out = aggregating_final(df, "k", {"s": "sum", "m": "max"})
    assert rows(out, "k", "s", "m") == [("a", 3, 9), ("b", 4, 1)]


def test_cdc_apply_latest_change_and_deletes(spark):
    changes = spark.createDataFrame([
        (1, "r", 1, "Lamp"), (2, "r", 2, "Stool"), (3, "c", 3, "Tischläufer"),
        (4, "u", 1, "Lamp v2"), (5, "d", 2, None), (5, "d", 2, None),  # redelivered copy
        (6, "d", 3, None), (7, "c", 3, " Back  "),
    ], "lsn bigint, op string, order_id bigint, item string")
    out = cdc_apply(changes, "order_id", "lsn", columns=["order_id", "item"])
    assert rows(out, "order_id", "item") == [(1, "Lamp v2"), (3, " Back  ")]


# ---------------------------------------------------------------------------
# Quantiles and bars


def nearest_rank(values, p):
    v = sorted(values)
    return v[max(math.ceil(p * len(v)), 1) - 1]


def test_exact_quantiles_match_numpy_and_nearest_rank(spark):
    random.seed(7)
    data = [(g, random.randint(0, 50 if g == "hot" else 10 ** 6))
            for g in ["hot"] * 3000 + ["a"] * 7 + ["b"] * 1 + ["c"] * 120]
    data += [("a", None), ("n", None)]
    df = spark.createDataFrame(data, "g string, v bigint")
    lin = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.5, 0.9], count_name="n")
           .collect()}
    near = {r["g"]: r["p90"] for r in exact_quantiles(df, ["g"], "v", [0.9], method="nearest")
            .collect()}
    assert "n" not in lin
    for g in ["hot", "a", "b", "c"]:
        values = [v for gg, v in data if gg == g and v is not None]
        assert lin[g]["n"] == len(values)
        assert math.isclose(lin[g]["p50"], float(np.percentile(values, 50)), rel_tol=1e-12)
        assert math.isclose(lin[g]["p90"], float(np.percentile(values, 90)), rel_tol=1e-12)
        assert near[g] == nearest_rank(values, 0.9)


def brute_sparkbar(points, width):
    xs = [x for x, _ in points]
    lo, hi = min(xs), max(xs)
    slots = {}
    for x, y in points:
        slots.setdefault((x - lo) * width // (hi - lo + 1), []).append(y)
    heights = {s: sum(v) / len(v) for s, v in slots.items()}
    top = max(heights.values())
    glyphs = "▁▂▃▄▅▆▇█"
    out = []
    for s in range(width):
        h = heights.get(s)
        out.append(" " if h is None or h <= 0 or top <= 0 else
                   glyphs[min(max(math.ceil(8 * h / top), 1), 8) - 1])
    return "".join(out)


def test_sparkbar_matches_brute_force(spark):
    random.seed(3)
    points = {"a": [(random.randint(0, 5000), random.randint(-3, 40)) for _ in range(300)],
              "b": [(10, 0), (20, -1)], "c": [(7, 3)]}
    df = spark.createDataFrame([(g, x, y) for g, ps in points.items() for x, y in ps],
                               "g string, x bigint, y bigint")
    got = {r["g"]: r["bar"] for r in sparkbar(df, ["g"], "x", "y", 20).collect()}
    assert got == {g: brute_sparkbar(ps, 20) for g, ps in points.items()}


# ---------------------------------------------------------------------------
# Parent walks


def brute_roots(parent):
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while True:
            if cur in seen:
                out[node] = (None, None)
                break
            seen.add(cur)
            p = parent[cur]
            if p is None:
                out[node] = (cur, depth)
                break
            if p not in parent:
                out[node] = (None, None)
                break
            cur, depth = p, depth + 1
    return out


def test_walk_to_root_matches_brute_force(spark):
    random.seed(11)
    parent = {1: None, 2: None}
    for i in range(3, 400):
        parent[i] = random.choice([None] + list(range(1, i)) * 3)
    parent[400] = 9999          # a parent that is not among the items
    parent[401] = 400
    parent[402], parent[403] = 403, 402   # a cycle
    chain = {1000 + i: (1000 + i - 1 if i else None) for i in range(300)}  # depth 299
    parent.update(chain)
    df = spark.createDataFrame(list(parent.items()), "id bigint, parent bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in walk_to_root(df, "id", "parent").collect()}
    assert got == brute_roots(parent)


# ---------------------------------------------------------------------------
# Dictionaries


def test_dictionary_join_and_lookup_defaults(spark):
    probe = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 10), (5, 13)],
                                  "o_orderkey bigint, o_custkey bigint")
    dictionary = spark.createDataFrame([(10, "Ann"), (12, "Bo"), (13, None)],
                                       "c_custkey bigint, c_name string")
    joined = dict_join(probe, dictionary, "o_custkey", "c_custkey")
    assert sorted(joined.select("o_orderkey", "c_name").collect(),
                  key=lambda r: r[0]) == [(1, "Ann"), (4, "Ann"), (5, None)]
    looked = dict_get(probe, dictionary, "o_custkey", "c_custkey", {"c_name": "qqq"})
    assert rows(looked, "o_orderkey", "c_name") == [(1, "Ann"), (2, "qqq"), (3, "qqq"), (4, "Ann"),
                                                    (5, "qqq")]


def test_refreshing_dictionary_reloads_when_stale(spark):
    loads = []

    def load():
        loads.append(1)
        return spark.createDataFrame([(len(loads), "v")], "k bigint, name string")

    d = RefreshingDictionary(load, min_seconds=1, max_seconds=10)
    first = d.get()
    assert d.get() is first and d.loads == 1
    d._loaded_at -= 11
    assert d.get().first()["k"] == 2 and d.loads == 2


def test_top_k_distinct_with_many_copies_at_the_top(spark):
    from olapkit.operators.aggregates import top_k_distinct
    rows = [("a", "x", 100)] * 50 + [("b", "x", 90)] * 40 + [("c", "x", 80), ("d", "x", 80),
                                                             ("e", "x", 10), ("f", "x", None)]
    df = spark.createDataFrame(rows, "query_id string, type string, memory bigint").repartition(3)
    order = [F.col("memory").desc_nulls_last(), "query_id", "type"]
    got = [r["query_id"] for r in top_k_distinct(df, ["query_id", "type"], order, 4).collect()]
    assert got == ["a", "b", "c", "d"]
    everything = top_k_distinct(df, ["query_id", "type"], order, 10).collect()
    assert [r["query_id"] for r in everything] == ["a", "b", "c", "d", "e", "f"]


def test_half_way_quantiles_are_exact(spark):
    from olapkit.operators.aggregates import exact_quantiles
    df = spark.createDataFrame([(355720 + i,) for i in range(6)], "v bigint")
    assert tuple(exact_quantiles(df, [], "v", [0.5, 0.9, 0.3]).first()) == (355722.5, 355724.5, 355721.5)


def test_quantiles_of_large_groups_order_only_what_they_need(spark):
    rng = random.Random(5)
    values = [rng.choice([0, 1, -7, 2**40 - 1, 2**40, 2**62, rng.randrange(10**6), -rng.randrange(10**9)])
              for _ in range(3000)] + [127, 128, 129] * 50
    rows = [(None if i % 3 else "a", v) for i, v in enumerate(values)] + [("b", 5), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    for method in ("linear", "nearest"):
        found = [sorted(map(str, exact_quantiles(df, ["g"], "v", [0.0, 0.37, 0.5, 0.999, 1.0], method, count_name="n",
                                                 large_groups=large).collect())) for large in (False, True)]
        assert found[0] == found[1] and len(found[0]) == 3
    starts = [r["r"] for r in df.where("v is not null").select("v", value_range(F.col("v")).alias("r")).orderBy("v").collect()]
    assert starts == sorted(starts)


def test_lineage_of_long_merge_chains_needs_no_more_joins(spark):
    """Part n merges part n - 1 with a new one.  All events are made up for the test."""
    joins = {}
    for depth in (2, 40):
        new = [("NewPart", f"n{i}", [], i) for i in range(depth + 1)]
        merges = [("MergeParts", f"m{i}", [f"m{i - 1}" if i > 1 else "n0", f"n{i}"], 100 + i) for i in range(1, depth + 1)]
        log = spark.createDataFrame(new + merges + merges[:1], "event_type string, part_name string, merged_from array<string>, at long")
        log = log.select("*", F.timestamp_seconds("at").alias("event_time"), F.lit(0).alias("error"),
                         *[F.lit(c).alias(c) for c in ("host", "database", "table")])
        found = part_lineage(log)
        rows = found.select("part_name", "leaf_parts", F.unix_seconds("first_insert"), F.unix_seconds("last_insert")).collect()
        assert [tuple(r) for r in rows] == [(f"m{depth}", depth + 1, 0, depth)]
        joins[depth] = found._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins[2] == joins[40]
