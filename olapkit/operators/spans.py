"""Spans of activity: rows of a key that follow one another without a long pause.

A busy key's rows never meet in one task.  They are cut into days first, each day is ordered by itself,
and only the first and last instant of its unbroken pieces are put in order per key.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _paused(before: str | Column, after: str, pause: timedelta) -> Column:
    return F.unix_micros(after) - F.unix_micros(before) > pause // timedelta(microseconds=1)


def _pieces(rows: DataFrame, keys: Sequence[str], time: str, pause: timedelta) -> DataFrame:
    """Rows numbered by ``_day`` and unbroken piece of that day."""
    rows = rows.dropna(subset=[*keys, time]).withColumn("_day", F.to_date(time))
    day = Window.partitionBy(*keys, "_day").orderBy(time)
    return (rows.withColumn("_new", F.coalesce(_paused(F.lag(time).over(day), time, pause), F.lit(False)))
            .withColumn("_piece", F.sum(F.col("_new").cast("int")).over(day)).drop("_new"))


def _joined(pieces: DataFrame, keys: Sequence[str], time: str, pause: timedelta) -> DataFrame:
    """Every piece with the first instant of the span it belongs to."""
    edges = pieces.groupBy(*keys, "_day", "_piece").agg(F.min(time).alias("_from"), F.max(time).alias("_to"))
    whole = Window.partitionBy(*keys).orderBy("_from")
    return (edges.withColumn("_new", F.coalesce(_paused(F.lag("_to").over(whole), "_from", pause), F.lit(True)))
            .withColumn("span_start", F.last(F.when(F.col("_new"), F.col("_from")), ignorenulls=True).over(whole)))


def active_spans(rows: DataFrame, keys: Sequence[str], time: str, pause: timedelta) -> DataFrame:
    """``span_start`` and ``span_end`` of each key's spans.  A span ends where the next row of the key
    comes more than ``pause`` later.  Rows with a null key or time belong to none."""
    return (_joined(_pieces(rows, keys, time, pause), keys, time, pause)
            .groupBy(*keys, "span_start").agg(F.max("_to").alias("span_end")))


def with_spans(rows: DataFrame, keys: Sequence[str], time: str, pause: timedelta) -> DataFrame:
    """The rows of :func:`active_spans`, each with the ``span_start`` of its span."""
    pieces = _pieces(rows, keys, time, pause)
    part = [*keys, "_day", "_piece"]
    return (pieces.join(_joined(pieces, keys, time, pause).select(*part, "span_start"), part)
            .drop("_day", "_piece"))
