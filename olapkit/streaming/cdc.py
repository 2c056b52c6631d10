"""Change-data replication: a mirror table kept from a snapshot plus a feed.

Each micro-batch appends the changes it has not seen before (by log
position) to a change store; the mirror is the change store read with the
keep-latest-by-position policy, deletes removed.  Re-running a batch
replaces its own folder, and a change delivered twice is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from olapkit.operators.merge import cdc_apply, replacing_final
from olapkit.sources.schemas import LONG
from olapkit.storage import VersionedTable, ensure_folder, gathered, write_batch
from olapkit.streaming.rollups import SeenKeys


class CdcMirror:
    def __init__(self, spark: SparkSession, root: str, change_schema: StructType,
                 key: str, position: str, op: str = "op", delete_ops=("d",),
                 columns: list[str] | None = None, compact_every: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = change_schema
        self.key, self.position, self.op = key, position, op
        self.delete_ops = tuple(delete_ops)
        self.columns = columns
        self.compact_every = compact_every
        pos_field = next(f for f in change_schema.fields if f.name == position)
        # Log positions grow with time, so a batch touches few position blocks.
        self.seen = SeenKeys(f"{self.root}/_seen", [position], StructType([pos_field]),
                             locality=lambda: F.floor(F.col(position) / F.lit(1 << 20)))
        self.seen.prepare(spark)
        ensure_folder(spark, self.changes_path,
                      StructType(list(change_schema.fields) + [StructField("batch_id", LONG)]))

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.seen.new_rows(batch, batch_id).persist()
        try:
            write_batch(gathered(fresh.drop("_bucket")), self.changes_path, batch_id,
                        sort_cols=[self.key, self.position])
            self.seen.record(fresh, batch_id)
            if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
                # Earlier batches are committed; this one may still be re-run.
                self.compact(batch_id - 1)
        finally:
            fresh.unpersist()

    def start(self, source: DataFrame) -> StreamingQuery:
        return (source.writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def _compactions(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/changes_compacted")

    def _compacted_upto(self) -> tuple[str | None, int]:
        gen = self._compactions().current()
        if gen is None:
            return None, -1
        return gen, int(gen.rsplit("upto=", 1)[1].split("-", 1)[0])

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(
            StructType(list(self.schema.fields) + [StructField("batch_id", LONG)])
        ).parquet(self.changes_path)

    def changes(self) -> DataFrame:
        """Changes still needed to build the mirror: the compacted latest
        change per key plus every change stored after it."""
        gen, upto = self._compacted_upto()
        fresh = self._stored().where(F.col("batch_id") > upto).drop("batch_id")
        if gen is None:
            return fresh
        return self.spark.read.schema(self.schema).parquet(gen).unionByName(fresh)

    def compact(self, upto_batch: int) -> None:
        """Keeps only the latest change per key among batches up to
        ``upto_batch`` (deletes stay as tombstones, so a later insert still
        wins by position).  Written first, then made live by a pointer."""
        gen_now, upto_now = self._compacted_upto()
        if upto_batch <= upto_now:
            return
        parts = self._stored().where((F.col("batch_id") > upto_now)
                                     & (F.col("batch_id") <= upto_batch)).drop("batch_id")
        if gen_now is not None:
            parts = self.spark.read.schema(self.schema).parquet(gen_now).unionByName(parts)
        latest = replacing_final(parts, self.key, self.position,
                                 columns=[f.name for f in self.schema.fields])
        table = self._compactions()
        target = f"{table.root}/upto={upto_batch}-{table.new_generation().rsplit('gen=', 1)[1]}"
        latest.sortWithinPartitions(self.key).write.mode("append").parquet(target)
        table.switch_to(target, f"batches up to {upto_batch}")

    def mirror(self) -> DataFrame:
        return cdc_apply(self.changes(), self.key, self.position, self.op, self.delete_ops,
                         self.columns)
