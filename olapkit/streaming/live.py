"""A live row count of a stream, refreshed on a timed trigger.

The count is a streaming aggregation in complete mode; its state is one
number in the checkpoint.  Every refresh appends a snapshot
``(row_count, refreshed_at)``; the newest snapshot is the current value and
counts never decrease because rows are only ever added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from olapkit.sources.schemas import LONG, TIMESTAMP, _schema
from olapkit.storage import ensure_folder, write_batch

SNAPSHOT_SCHEMA = _schema(("row_count", LONG), ("refreshed_at", TIMESTAMP), ("batch_id", LONG))


class LiveRowCount:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_folder(spark, self.path, SNAPSHOT_SCHEMA)

    @property
    def path(self) -> str:
        return f"{self.root}/snapshots"

    def _snapshot(self, counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.select(F.col("row_count"),
                                  F.current_timestamp().alias("refreshed_at")),
                    self.path, batch_id)

    def start(self, rows: DataFrame, refresh_seconds: int = 3) -> StreamingQuery:
        counts = rows.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        return (counts.writeStream.outputMode("complete").foreachBatch(self._snapshot)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(processingTime=f"{refresh_seconds} seconds").start())

    def snapshots(self) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.path)

    def current(self) -> DataFrame:
        """The newest snapshot, one row."""
        return (self.snapshots().orderBy(F.desc("batch_id")).limit(1)
                .select("row_count", "refreshed_at"))
