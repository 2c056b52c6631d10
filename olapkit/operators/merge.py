"""Merge policies of keyed tables, applied at read or during compaction.

Stored rows are never unique per key: inserts append, and the policy says
how rows of one key fall together.  Each operator is one ``groupBy`` on the
key with map-side partial aggregation; no operator collects a key's rows.

``seq`` is a caller-supplied total order of insertion (a version column, a
log position, ``(batch_id, offset)``); Spark has no insertion order of its
own.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def replacing_final(df: DataFrame, key: str | Sequence[str], seq: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Keep-latest: one row per key, the one with the greatest ``seq``.

    Rows with a NULL key are dropped.  Among exact repeats any copy is kept.
    """
    keys = _keys(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    kept = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    latest = kept.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_row"))
    order = list(columns or df.columns)
    return latest.select(*keys, "_row.*").select(*[c for c in order])


def summing_final(df: DataFrame, key: str | Sequence[str], sums: Sequence[str],
                  others_by: str | None = None, drop_zero: bool = False) -> DataFrame:
    """Sum numeric columns per key; other columns take the first row by
    ``others_by`` when given.  Rows whose sums are all zero are kept unless
    ``drop_zero``."""
    keys = _keys(key)
    others = [c for c in df.columns if c not in keys and c not in sums
              and c != others_by]
    aggs = [F.sum(c).alias(c) for c in sums]
    if others_by:
        aggs += [F.min_by(F.col(c), F.col(others_by)).alias(c) for c in others]
    out = df.groupBy(*keys).agg(*aggs)
    if drop_zero:
        out = out.where(~F.expr(" AND ".join(f"`{c}` = 0" for c in sums)))
    return out


def collapsing_final(df: DataFrame, key: str | Sequence[str], sign: str, seq: str,
                     state: Sequence[str], weight: str | None = None) -> DataFrame:
    """``+1`` rows set a key's state and ``-1`` rows cancel it.

    With ``s`` the sum of signs, the last ``+1`` row is returned when
    ``s > 0``, or when ``s = 0`` and the last row is ``+1``; otherwise the
    key is absent.  A cancel row may carry only the key.  ``weight`` names a
    column of row multiplicities written by :func:`collapsing_compact`.
    """
    keys = _keys(key)
    row = F.struct(*[F.col(c) for c in state])
    signed = F.col(sign) if weight is None else F.col(sign) * F.coalesce(F.col(weight), F.lit(1))
    agg = df.groupBy(*keys).agg(
        F.sum(signed).alias("_s"),
        F.max_by(F.col(sign), F.col(seq)).alias("_last_sign"),
        F.max_by(row, F.when(F.col(sign) == 1, F.col(seq))).alias("_row"))
    keep = (F.col("_s") > 0) | ((F.col("_s") == 0) & (F.col("_last_sign") == 1))
    return agg.where(keep & F.col("_row").isNotNull()).select(*keys, "_row.*")


def collapsing_compact(df: DataFrame, key: str | Sequence[str], sign: str,
                       seq: str, state: Sequence[str]) -> DataFrame:
    """Compaction form of :func:`collapsing_final`: rows that later batches
    still need are kept, so merging the result with new rows gives the same
    answer as merging everything.

    Per key it keeps two rows: the last ``+1`` row weighted by the number of
    ``+1`` rows, and one ``-1`` row weighted by the number of cancels, each
    at the position of the last row of its sign, so the sign sum, the last
    sign and the last ``+1`` state are unchanged.  Read the result with
    ``collapsing_final(..., weight='_weight')``.
    """
    keys = _keys(key)
    row = F.struct(*[F.col(c) for c in state])
    agg = df.groupBy(*keys).agg(
        F.sum(F.when(F.col(sign) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(sign) == -1, 1).otherwise(0)).alias("_neg"),
        F.max_by(row, F.when(F.col(sign) == 1, F.col(seq))).alias("_row"),
        F.max(F.when(F.col(sign) == 1, F.col(seq))).alias("_pos_seq"),
        F.max(F.when(F.col(sign) == -1, F.col(seq))).alias("_neg_seq"))
    plus = agg.where(F.col("_row").isNotNull()).select(
        *keys, "_row.*", F.col("_pos").cast("long").alias("_weight"),
        F.lit(1).cast("int").alias(sign), F.col("_pos_seq").alias(seq))
    minus = agg.where(F.col("_neg") > 0).select(
        *keys, *[F.lit(None).alias(c) for c in state],
        F.col("_neg").cast("long").alias("_weight"), F.lit(-1).cast("int").alias(sign),
        F.col("_neg_seq").alias(seq))
    return plus.unionByName(minus, allowMissingColumns=True)


def aggregating_final(df: DataFrame, key: str | Sequence[str],
                      states: dict[str, str]) -> DataFrame:
    """Merge stored partial aggregate states per key; the result is still a
    state.  ``states`` maps a state column to its merge function: ``sum``,
    ``min``, ``max`` or ``count`` (counts merge by summing)."""
    merge = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    keys = _keys(key)
    return df.groupBy(*keys).agg(*[merge[f](c).alias(c) for c, f in states.items()])


def cdc_apply(changes: DataFrame, key: str | Sequence[str], position: str,
              op: str = "op", delete_ops: Sequence[str] = ("d",),
              columns: Sequence[str] | None = None) -> DataFrame:
    """Mirror of a source table from a snapshot plus a change feed: per key
    the change with the greatest log position, absent when it is a delete.
    Redelivered copies of a change share its position and apply once."""
    keys = _keys(key)
    cols = list(columns or [c for c in changes.columns if c not in (position, op)])
    latest = replacing_final(changes.select(*dict.fromkeys(keys + cols + [position, op])),
                             keys, position)
    return latest.where(~F.col(op).isin(list(delete_ops))).select(*cols)
