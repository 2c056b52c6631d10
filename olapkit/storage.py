"""Table locations on shared storage: generations, pointers and batch folders.

Plain Parquet has no transactions, so jobs that rewrite a table (compaction,
retention, tiering, stream replay) write a new *generation* folder, verify
it, and then append a pointer record naming it.  Readers follow the newest
pointer.  Nothing is deleted: superseded generations stay until an operator
removes them, so a reader that started on the old generation keeps working
and a failed rewrite leaves the table untouched.

Streaming sinks write each micro-batch into its own ``batch_id=N`` partition
with dynamic partition overwrite, so a batch that is run again after a
failure replaces exactly its own output.
"""

from __future__ import annotations

import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

POINTER_DIR = "_pointer"
POINTER_SCHEMA = "seq long, generation string, note string"


class VersionedTable:
    """A table root holding generation folders and an append-only pointer log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_generation(self) -> str:
        return f"{self.root}/gen={time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def current(self) -> str | None:
        try:
            rows = (self.spark.read.schema(POINTER_SCHEMA)
                    .json(f"{self.root}/{POINTER_DIR}")
                    .orderBy(F.desc("seq")).limit(1).collect())
        except Exception as exc:  # no pointer written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return rows[0]["generation"] if rows else None

    def switch_to(self, generation: str, note: str = "") -> None:
        """Append a pointer record; the newest record names the live generation."""
        record = self.spark.createDataFrame([(time.time_ns(), generation, note)],
                                            POINTER_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/{POINTER_DIR}")

    def read(self, schema: StructType) -> DataFrame:
        gen = self.current()
        if gen is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(gen)


def ensure_folder(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make ``path`` readable as an empty Parquet table of ``schema``."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_cols: Sequence[str] = (), sort_cols: Sequence[str] = (),
                file_format: str = "parquet") -> None:
    """Write one micro-batch idempotently into ``path``.

    The rows land in ``<partition cols>/batch_id=N`` folders and the write
    replaces only those folders, so running batch N again after a failure
    neither loses nor repeats rows.  Files are sorted by ``sort_cols``.
    """
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    parts = list(partition_cols) + ["batch_id"]
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).format(file_format).save(path))


def gathered(df: DataFrame, *columns: str) -> DataFrame:
    """The rows in as few tasks as their size asks for, those with equal ``columns`` together.

    A persisted batch keeps a part for every shuffle task, and each part would write a small file of its
    own into every partition folder: thousands a batch, which later batches have to list and open."""
    return df.hint("rebalance", *columns)


def committed_before(batch_id: int) -> F.Column:
    """Rows of batches that finished before ``batch_id`` (a replayed batch
    must not see its own earlier, possibly partial, attempt)."""
    return F.col("batch_id") < F.lit(int(batch_id))


MANIFEST_SCHEMA = "seq long, partition string, volume string, version long, dropped boolean"


class PartitionedTable:
    """A table partitioned by one column, whose live partitions are listed in
    an append-only manifest.

    Data lives at ``<root>/<volume>/<column>=<value>/v=<version>/``.  The
    manifest maps each partition value to the volume and version that hold
    it; rewriting a partition writes a new version first and then appends a
    manifest record, so readers never see a half-written partition and a
    failed job leaves the table as it was.  One writer at a time.  Superseded
    versions are not read.  :meth:`remove_replaced` deletes those that the same
    object wrote; removing versions of earlier runs is left to the operator.
    The manifest holds one record per partition change, so it stays small
    (days, not rows) and is read with a filter on the latest records.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, schema: StructType,
                 default_volume: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        self.schema = schema
        self.default_volume = default_volume
        self._folders: dict[tuple[str, int], str] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def volume_path(self, volume: str) -> str:
        return f"{self.root}/{volume}"

    def live(self) -> DataFrame:
        """One row per live partition: partition, volume, version."""
        try:
            records = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
            records.schema  # resolve the path now
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA).drop("seq", "dropped")
            raise
        latest = records.groupBy("partition").agg(
            F.max_by(F.struct("volume", "version", "dropped"), "seq").alias("r"))
        return (latest.where(~F.col("r.dropped"))
                .select("partition", "r.volume", "r.version"))

    def _record(self, rows: list[tuple[str, str, int, bool]]) -> None:
        if not rows:
            return
        seq = time.time_ns()
        df = self.spark.createDataFrame([(seq, p, v, n, d) for p, v, n, d in rows],
                                        MANIFEST_SCHEMA)
        df.coalesce(1).write.mode("append").json(self.manifest_path)

    def write_partitions(self, df: DataFrame, volume: str | None = None,
                         sort_cols: Sequence[str] = (), compression: str = "zstd",
                         range_partitions: int | None = None,
                         max_records_per_file: int | None = None) -> None:
        """Writes the partitions present in ``df`` as new versions and makes
        them live; partitions not in ``df`` are untouched.

        Rows are range-partitioned on (partition column, sort columns), so a
        partition holding a third of the rows is written by many tasks, each
        producing a sorted file.
        """
        volume = volume or self.default_volume
        version = time.time_ns()
        c = self.column
        out = df.withColumn("v", F.lit(version))
        if range_partitions:
            out = out.repartitionByRange(range_partitions, c, *sort_cols)
        else:
            out = out.repartitionByRange(c, *sort_cols)
        out = out.sortWithinPartitions(c, *sort_cols)
        writer = out.write.mode("append").option("compression", compression)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.partitionBy(c, "v").parquet(self.volume_path(volume))
        # What was written, by folder: bounded by the number of partitions.
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        written = (self.spark.read.schema(self._stored_schema()).parquet(self.volume_path(volume))
                   .where(F.col("v") == version)
                   .select(F.col(c).cast("string"), folder).distinct().collect())
        self._folders.update({(value, version): path for value, path in written})
        self._record([(value, volume, version, False) for value, _ in written])

    def remove_replaced(self) -> list[str]:
        """Deletes the version folders that this object wrote and that are no
        longer live, and returns them.  Readers that started before the table
        was switched must have finished."""
        live = {(r["partition"], r["version"]) for r in self.live().collect()}
        replaced = [key for key in self._folders if key not in live]
        jvm, removed = self.spark._jvm, []
        settings = self.spark._jsparkSession.sessionState().newHadoopConf()
        for key in replaced:
            removed.append(self._folders.pop(key))
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(removed[-1]))
            path.getFileSystem(settings).delete(path, True)
        return removed

    def drop_partitions(self, values: Sequence[str]) -> None:
        self._record([(str(p), "", 0, True) for p in values])

    def repoint(self, moves: Sequence[tuple[str, str, int]]) -> None:
        """Make (partition, volume, version) triples live, e.g. after a move."""
        self._record([(p, v, n, False) for p, v, n in moves])

    def volumes(self) -> list[str]:
        return [r["volume"] for r in self.live().select("volume").distinct().collect()]

    def read(self, with_location: bool = False) -> DataFrame:
        """Rows of the live partitions, across volumes.  Filters on the
        partition column prune folders."""
        live = self.live().collect()
        frames = []
        by_volume: dict[str, list[str]] = {}
        for r in live:
            by_volume.setdefault(r["volume"], []).append(f"{r['partition']}/{r['version']}")
        data_schema = self._stored_schema()
        for volume, keys in sorted(by_volume.items()):
            df = (self.spark.read.schema(data_schema).parquet(self.volume_path(volume))
                  .where(F.concat_ws("/", F.col(self.column).cast("string"),
                                     F.col("v").cast("string")).isin(keys)))
            if with_location:
                df = df.withColumn("_volume", F.lit(volume))
            frames.append(df)
        if not frames:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("_volume", F.lit(None).cast("string")) \
                if with_location else empty
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        cols = [f.name for f in self.schema.fields] + (["_volume"] if with_location else [])
        return out.select(*cols)

    def _stored_schema(self) -> StructType:
        """The table's columns as they lie in its folders: partition and version last."""
        return StructType([f for f in self.schema.fields if f.name != self.column]
                          + [self.schema[self.column], StructField("v", LongType())])
