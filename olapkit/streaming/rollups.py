"""Materialized-view style rollups over streams.

Each micro-batch is aggregated on its own and the *partial* aggregates are
appended to a target table; nothing about earlier batches is held in memory
and late rows simply add one more partial.  Reading a target merges its
partials (sum of sums, max of maxes), so the result does not depend on how
the input was split into batches.  A cascade feeds the next level from the
batch's own partials, never from the whole table.

Targets are written per batch (``batch_id=N`` with dynamic overwrite), so a
batch re-run after a restart replaces its own partials instead of adding
them twice.  Where copies of an input row may arrive in different batches,
``SeenKeys`` drops keys already stored by earlier batches with an
anti-join against a bucketed key index.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from olapkit.sources.schemas import LONG
from olapkit.storage import VersionedTable, committed_before, ensure_folder, gathered, write_batch


#: Size of quantile sketches: ranks are off by some 0.3% of the rows, at 20 KB a sketch.
QUANTILE_SKETCH = 1000
#: Size of distinct-count sketches (a power of 2): counts are off by some 0.8%, at 16 KB a sketch.
DISTINCT_SKETCH = 14
#: How the partials of a column merge: totals, extremes, distinct-count sketches, quantile sketches.
MERGES: dict[str, Callable[[str], Column]] = {
    "sum": F.sum, "max": F.max, "min": F.min, "distinct": F.hll_union_agg,
    "quantiles": lambda c: F.kll_merge_agg_bigint(c, QUANTILE_SKETCH)}


def merged(partials: DataFrame, keys: Sequence[str], merges: dict[str, str]) -> DataFrame:
    """One row per key, with the partials of each column merged."""
    return partials.groupBy(*keys).agg(*[MERGES[kind](c).alias(c) for c, kind in merges.items()])


def by_period(hourly: DataFrame, keys: Sequence[str], merges: dict[str, str], hour: str = "hour",
              periods: Sequence[str] = ("hour", "day", "month")) -> DataFrame:
    """Hourly partials merged into longer periods: one row per key, ``period`` and ``period_start``."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, hour).alias("period_start"))
                                 for p in periods]))
    return merged(hourly.select("*", starts.alias("_period")).select("*", "_period.*"),
                  [*keys, "period", "period_start"], merges)


@dataclass
class SeenKeys:
    """Index of row keys stored by earlier batches.

    The index is partitioned by ``locality``, a column that copies of a row
    share and that new batches cover only a few values of (the event date
    of a log row, the block of a log position).  A batch reads only the
    index partitions of the values it holds, so checking a batch costs what
    the batch touches, not the whole history.  Without ``locality`` a hash
    bucket of the key is used.
    """

    path: str
    keys: Sequence[str]
    key_schema: StructType
    locality: Callable[[], F.Column] | None = None
    buckets: int = 64

    def _bucket(self) -> F.Column:
        if self.locality is not None:
            return self.locality().cast("long")
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("long")

    def _schema(self) -> StructType:
        return StructType(list(self.key_schema.fields)
                          + [StructField("bucket", LONG), StructField("batch_id", LONG)])

    def prepare(self, spark: SparkSession) -> None:
        ensure_folder(spark, self.path, self._schema())

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.dropDuplicates(list(self.keys)).withColumn("_bucket", self._bucket())
        # The partition values of this batch: few, so they prune the index.
        touched = [r[0] for r in batch.select(self._bucket()).distinct().collect()]
        seen = (batch.sparkSession.read.schema(self._schema()).parquet(self.path)
                .where(committed_before(batch_id) & F.col("bucket").isin(touched))
                .select(*self.keys, F.col("bucket").alias("_bucket")))
        return rows.join(seen, list(self.keys) + ["_bucket"], "left_anti")

    def record(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(gathered(rows.select(*self.keys, F.col("_bucket").alias("bucket")), "bucket"), self.path,
                    batch_id, ["bucket"])


@dataclass
class Level:
    """One rollup level: a name, a function from the batch's input (or the
    previous level's partials) to partial aggregates, and how partials merge."""

    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    merges: dict[str, str]
    schema: StructType


class RollupCascade:
    """Appends per-batch partials to each level's target under ``root``.

    Level 1 aggregates the batch; level ``i + 1`` aggregates level ``i``'s
    partials of the same batch.  With ``compact_every`` the partials of
    earlier batches are folded into a merged generation every that many
    batches.
    """

    def __init__(self, spark: SparkSession, root: str, levels: Sequence[Level],
                 seen: SeenKeys | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 compact_every: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.levels = list(levels)
        self.seen = seen
        self.prepare = prepare
        self.compact_every = compact_every
        for level in self.levels:
            ensure_folder(spark, self._path(level),
                          StructType(list(level.schema.fields) + [StructField("batch_id", LONG)]))
        if seen is not None:
            seen.prepare(spark)

    def _path(self, level: Level) -> str:
        return f"{self.root}/{level.name}"

    def _prepared(self, rows: DataFrame) -> DataFrame:
        return rows if self.prepare is None else self.prepare(rows)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._store(self._prepared(batch), batch_id)

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        if self.seen is not None:
            rows = self.seen.new_rows(rows, batch_id).persist()
        cached = []
        try:
            current = rows
            for level in self.levels:
                partial = level.aggregate(current).select(*[f.name for f in level.schema.fields])
                partial = partial.persist()
                cached.append(partial)
                write_batch(gathered(partial), self._path(level), batch_id)
                current = partial
            if self.seen is not None:
                self.seen.record(rows, batch_id)
            if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
                # Earlier batches are committed; this one may still be re-run.
                for level in self.levels:
                    self.compact(level.name, batch_id - 1)
        finally:
            for df in cached:
                df.unpersist()
            if self.seen is not None:
                rows.unpersist()

    def start(self, source: DataFrame, checkpoint: str | None = None,
              processing_time: str | None = None) -> StreamingQuery:
        # Prepared ahead of the batches, so that the scan reads only the columns and rows it needs.
        writer = (self._prepared(source).writeStream.foreachBatch(self._store)
                  .option("checkpointLocation", checkpoint or f"{self.root}/_checkpoint"))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=True))
        return writer.start()

    def _compactions(self, level: Level) -> VersionedTable:
        return VersionedTable(self.spark, f"{self._path(level)}_compacted")

    def _compacted_upto(self, level: Level) -> tuple[str | None, int]:
        """The live compacted generation of a level and the last batch it holds."""
        gen = self._compactions(level).current()
        if gen is None:
            return None, -1
        return gen, int(gen.rsplit("upto=", 1)[1].split("-", 1)[0])

    def partials(self, name: str) -> DataFrame:
        """The level's partial rows: the compacted generation, if any, plus
        the batches written after it."""
        level = next(lv for lv in self.levels if lv.name == name)
        stored = self.spark.read.schema(
            StructType(list(level.schema.fields) + [StructField("batch_id", LONG)])
        ).parquet(self._path(level))
        gen, upto = self._compacted_upto(level)
        fresh = stored.where(F.col("batch_id") > upto).drop("batch_id")
        if gen is None:
            return fresh
        return self.spark.read.schema(level.schema).parquet(gen).unionByName(fresh)

    def read(self, name: str) -> DataFrame:
        """The level with its partials merged: one row per key."""
        level = next(lv for lv in self.levels if lv.name == name)
        return merged(self.partials(name), level.keys, level.merges)

    def compact(self, name: str, upto_batch: int) -> None:
        """Folds the partials of batches up to ``upto_batch`` (all committed)
        into one merged generation, so reads stop growing with the number of
        batches.  The new generation is written first and then made live by
        a pointer record; batch folders are left in place and skipped."""
        level = next(lv for lv in self.levels if lv.name == name)
        gen_now, upto_now = self._compacted_upto(level)
        if upto_batch <= upto_now:
            return
        stored = self.spark.read.schema(
            StructType(list(level.schema.fields) + [StructField("batch_id", LONG)])
        ).parquet(self._path(level))
        parts = stored.where((F.col("batch_id") > upto_now)
                             & (F.col("batch_id") <= upto_batch)).drop("batch_id")
        if gen_now is not None:
            parts = self.spark.read.schema(level.schema).parquet(gen_now).unionByName(parts)
        table = self._compactions(level)
        target = f"{table.root}/upto={upto_batch}-{table.new_generation().rsplit('gen=', 1)[1]}"
        merged(parts, level.keys, level.merges).select(*[f.name for f in level.schema.fields]) \
            .write.mode("append").parquet(target)
        table.switch_to(target, f"batches up to {upto_batch}")
