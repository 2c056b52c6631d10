"""Differences between two copies of a table."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_tables(source: DataFrame, copy: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key on which the tables differ: ``difference`` is ``missing`` (only the source has
    it), ``extra`` (only the copy) or ``changed``, with the names of the differing columns.

    Keys are unique in each table.  Nulls equal each other and differ from every value."""
    others = [c for c in source.columns if c not in key]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*key).alias(f"{name}_key"), F.struct(F.lit(1), *others).alias(name))

    same = reduce(and_, [F.col(f"source_key.{k}").eqNullSafe(F.col(f"copy_key.{k}")) for k in key])
    both = side(source, "source").join(side(copy, "copy"), same, "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"copy.{c}")), F.lit(c)) for c in others]).cast("array<string>"))
    difference = (F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "extra")
                  .when(F.size(changed) > 0, "changed"))
    return (both.select(F.coalesce("source_key", "copy_key").alias("_key"), difference.alias("difference"),
                        F.when(difference == "changed", changed).otherwise(F.array().cast("array<string>"))
                        .alias("changed_columns"))
            .where("difference is not null").select("_key.*", "difference", "changed_columns"))
