"""Aggregations that Spark has no single built-in for, kept distributed.

Exact quantiles are computed from value counts instead of per-group value
maps: counting ``(group, value)`` pairs is an ordinary hash aggregation with
map-side combining, so a group holding a third of all rows is spread over as
many tasks as it has distinct values.  Only the sorted distinct values of one
group meet in one task, and that step is a spillable sort, not a hash map.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_, or_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, keys: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies.

    Projects ``columns`` first so the shuffle carries only what is needed.
    Filters that look at row content may run before this step: copies pass or
    fail together.
    """
    if columns is not None:
        wanted = list(dict.fromkeys(list(keys) + list(columns)))
        df = df.select(*wanted)
    return df.dropDuplicates(list(keys))


def _prob_name(p: float) -> str:
    return ("p" + format(Decimal(str(p)) * 100, "f").rstrip("0").rstrip(".")).replace(".", "_")


def value_range(value: Column) -> Column:
    """Number of the range that a value lies in, rising with the value.

    Each power of two is cut into 64 ranges, so a group has some thousands at most and one range
    holds values that differ by less than 2%.  Rounding of the logarithm does not matter: the
    last range of one power is numbered on into the next."""
    size = F.abs(value.cast("double")) + 1
    power = F.floor(F.log2(size))
    return (F.signum(value.cast("double")) * (power * 64 + F.floor(size / F.pow(F.lit(2.0), power) * 64))).cast("int")


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], method: str = "linear",
                    names: Sequence[str] | None = None,
                    count_name: str | None = None,
                    weight_col: str | None = None, counted: bool = False,
                    large_groups: bool = False) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, one output column per prob.

    ``method='linear'`` interpolates between the order statistics at
    ``p * (n - 1)`` (0-based); ``method='nearest'`` returns the smallest value
    with at least a share ``p`` of the values at or below it.  NULL values
    are ignored; groups with only NULLs are absent.  ``count_name`` adds the
    number of non-NULL values per group.  With ``weight_col`` each input row
    stands for that many values; with ``counted`` the rows are already one
    per (group, value) and are not aggregated again.

    One task puts the distinct values of a group in order, which is quickest for
    the many groups of a fine grouping.  ``large_groups`` is for groups that grow
    with the table: it orders only the ranges of values that hold the quantiles.
    """
    if method not in ("linear", "nearest"):
        raise ValueError("method is 'linear' or 'nearest'")
    names = list(names) if names else [_prob_name(p) for p in probs]
    g = list(group_cols)
    v = F.col(value_col)
    if counted and weight_col:
        counts = df.where(v.isNotNull()).select(*g, value_col, F.col(weight_col).alias("_cnt"))
    else:
        weight = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
        counts = (df.where(v.isNotNull())
                  .groupBy(*g, value_col).agg(weight.alias("_cnt")))
    def positions(p: float) -> list[Column]:
        """Ranks, from 0, of the values that the quantile is made of."""
        if method == "nearest":
            exact = F.lit(Decimal(str(p))).cast("decimal(20,10)")
            return [F.greatest(F.ceil(exact * F.col("_n")), F.lit(1)) - 1]
        num, den = Decimal(str(p)).as_integer_ratio()
        at = F.lit(num) * (F.col("_n") - 1)
        return [F.floor(at / den), F.ceil(at / den)]

    def in_order(*keys: str) -> WindowSpec:
        return Window.partitionBy(*g, *keys[:-1]).orderBy(keys[-1])

    if large_groups:
        counts = counts.withColumn("_range", value_range(v))
        # A few thousand ranges a group at most.
        ranges = (counts.groupBy(*g, "_range").agg(F.sum("_cnt").alias("_held"))
                  .withColumn("_n", F.sum("_held").over(Window.partitionBy(*g)))
                  .withColumn("_before", F.sum("_held").over(in_order("_range")) - F.col("_held")))
        wanted = reduce(or_, [(F.col("_before") <= at) & (at < F.col("_before") + F.col("_held"))
                              for p in probs for at in positions(p)])
        ranges = ranges.where(wanted).select(*[F.col(c).alias(f"_of_{c}") for c in [*g, "_range"]], "_n", "_before")
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*g, "_range"]]
        counts, keys = counts.join(ranges, reduce(and_, same)), ["_range", value_col]
    else:
        counts = counts.withColumns({"_n": F.sum("_cnt").over(Window.partitionBy(*g)), "_before": F.lit(0)})
        keys = [value_col]
    ranked = (counts.withColumn("_cum", F.col("_before") + F.sum("_cnt").over(in_order(*keys)))
              .withColumn("_first", F.col("_cum") - F.col("_cnt")))

    def covers(index: Column) -> Column:
        return (F.col("_first") <= index) & (index < F.col("_cum"))

    aggs, finals = [], []
    for p, name in zip(probs, names):
        if method == "linear":
            # The position is a fraction of whole numbers and the only division
            # comes last, so a half-way result of integers is exactly x.5.
            num, den = Decimal(str(p)).as_integer_ratio()
            pos = F.lit(num) * (F.col("_n") - 1)
            (lo, hi), rest = positions(p), pos % den
            aggs += [F.max(F.when(covers(lo), v)).alias(f"_{name}_lo"),
                     F.max(F.when(covers(hi), v)).alias(f"_{name}_hi"),
                     F.max(rest).alias(f"_{name}_rest")]
            lo_v = F.col(f"_{name}_lo").cast("double")
            hi_v = F.col(f"_{name}_hi").cast("double")
            rest = F.col(f"_{name}_rest")
            finals.append(((lo_v * (den - rest) + hi_v * rest) / den).alias(name))
        else:
            # Nearest rank in exact decimal arithmetic: ceil(p * n), 1-based.
            aggs.append(F.max(F.when(covers(positions(p)[0]), v)).alias(name))
            finals.append(F.col(name))
    if count_name:
        aggs.append(F.max("_n").alias(count_name))
        finals.append(F.col(count_name))
    picked = ranked.groupBy(*g).agg(*aggs)
    return picked.select(*g, *finals)


# Glyphs of a bar chart, lowest to highest.
BAR_GLYPHS = "▁▂▃▄▅▆▇█"


def sparkbars(df: DataFrame, group_cols: Sequence[str], x_col: str, y_cols: dict[str, str],
              width: int = 100) -> DataFrame:
    """One text bar chart per group for each ``name: y`` in ``y_cols``, over
    integer ``x``, computed in one pass.

    Slot ``(x - min x) * width div (max x - min x + 1)``; a slot's height is
    the mean ``y`` in it; glyph ``ceil(8 * height / max height)``.  Empty or
    non-positive slots are spaces.  Each group collects at most ``width``
    slot entries, so the per-group state is bounded.
    """
    g = list(group_cols)
    x = F.col(x_col)
    bounds = df.groupBy(*g).agg(F.min(x).alias("_xmin"), F.max(x).alias("_xmax"))
    slotted = (df.join(bounds, g)
               .withColumn("_slot", F.floor((x - F.col("_xmin")) * width
                                            / (F.col("_xmax") - F.col("_xmin") + 1))
                           .cast("int")))
    heights = slotted.groupBy(*g, "_slot").agg(
        *[F.avg(y).alias(f"_h_{name}") for name, y in y_cols.items()])
    tallest = Window.partitionBy(*g)

    def glyph(h: str) -> F.Column:
        top = F.max(h).over(tallest)
        level = F.least(F.greatest(F.ceil(8 * F.col(h) / top), F.lit(1)), F.lit(8)).cast("int")
        return F.when((F.col(h) > 0) & (top > 0), F.substring(F.lit(BAR_GLYPHS), level, 1))

    glyphs = heights.select(*g, "_slot", *[glyph(f"_h_{n}").alias(f"_g_{n}") for n in y_cols])
    per_group = glyphs.groupBy(*g).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col(f"_g_{n}").isNotNull(),
                                                 F.struct("_slot", f"_g_{n}"))))
        .alias(f"_m_{n}") for n in y_cols])

    def bar(n: str) -> F.Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                                        lambda i: F.coalesce(F.element_at(F.col(f"_m_{n}"), i),
                                                             F.lit(" "))), "")

    return per_group.select(*g, *[bar(n).alias(n) for n in y_cols])


def sparkbar(df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str,
             width: int = 100, name: str = "bar") -> DataFrame:
    """A single text bar chart per group; see :func:`sparkbars`."""
    return sparkbars(df, group_cols, x_col, {name: y_col}, width)


def with_total_level(df: DataFrame, key_cols: Sequence[str],
                     flag: str = "is_total") -> DataFrame:
    """Each row twice: once with its keys and ``flag`` false, once with the keys
    NULL and ``flag`` true, so one grouping yields the groups and a grand total
    computed from the input rows.  Empty input gives no total row."""
    out = df.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias(flag))
    for k in key_cols:
        out = out.withColumn(k, F.when(~F.col(flag), F.col(k)))
    return out


def top_k_distinct(df: DataFrame, key_cols: Sequence[str], order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` counting rows equal in ``key_cols``
    once, for tables whose rows equal in the key are exact copies.

    The keys are found first, with a per-partition heap over the key and order
    columns (no full shuffle); where copies fill the heap, the next pass leaves
    out the keys already found.  Only keys reach the driver, at most ``2 * k``
    a pass; the rows themselves are then read by key and stay in Spark.
    """
    keys = list(key_cols)

    def has_key_in(rows: list) -> Column:
        equal = [reduce(and_, [F.col(c).eqNullSafe(row[c]) for c in keys]) for row in rows]
        return reduce(or_, equal, F.lit(False))

    found: list = []
    while len(found) < k:
        head = df.where(~has_key_in(found)).orderBy(*order).limit(2 * k).select(*keys).collect()
        found += list(dict.fromkeys(head))[:k - len(found)]
        if len(head) < 2 * k:
            break
    return df.where(has_key_in(found)).dropDuplicates(keys).orderBy(*order)
