"""File queues: ingest each landed file once, in name order or in any order.

Ordered mode processes files strictly by ascending name: it keeps the last
processed name (the high-water mark) in an ingest log and takes, per batch,
the next names after it.  Spark's own file stream orders files by
modification time, which would skip a late-landing file whose name sorts
earlier, so the ordered queue lists names itself.  Only file names (bounded
per batch) reach the driver; the file contents stay in executors.

Unordered mode is Spark's file stream: each new file name once, in any
order, with the processed names kept in the checkpoint.

Both modes append one ingest-log row per file: name, rows, status, start
and end time.  A batch writes its data under ``batch_id=N`` first and its
ingest-log rows last; readers only see batches that have log rows, and a
batch re-run after a failure overwrites its own folder.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from olapkit.session import ANY_AGE
from olapkit.sources.schemas import LONG, STRING, TIMESTAMP, StructField, _schema
from olapkit.storage import ensure_folder, write_batch

INGEST_LOG_STORED = _schema(
    ("file_name", STRING), ("rows_processed", LONG), ("status", STRING),
    ("processing_start_time", TIMESTAMP), ("processing_end_time", TIMESTAMP),
    ("batch_id", LONG))

PROCESSED = "Processed"


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LONG)])


class OrderedFileQueue:
    """Name-ordered, exactly-once ingestion of files into a table.

    ``transform`` turns the lines of a set of files (columns ``file_name``
    plus the file's own columns) into the rows to store, keeping a
    ``file_name`` column so rows can be counted per file.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 transform: Callable[[DataFrame], DataFrame],
                 sort_cols: tuple[str, ...] = (), max_files_per_batch: int = 1000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.transform = transform
        self.sort_cols = sort_cols
        self.max_files = max_files_per_batch
        ensure_folder(spark, self.log_path, INGEST_LOG_STORED)
        ensure_folder(spark, self.table_path, _with_batch(schema))

    @property
    def log_path(self) -> str:
        return f"{self.root}/ingest_log"

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    def _state(self) -> tuple[str | None, int]:
        row = (self.spark.read.schema(INGEST_LOG_STORED).parquet(self.log_path)
               .agg(F.max("file_name").alias("hw"), F.max("batch_id").alias("b"))
               .collect()[0])
        return row["hw"], (-1 if row["b"] is None else int(row["b"]))

    def run_once(self, files: DataFrame) -> int:
        """Ingest the next batch of files after the high-water mark; returns
        the number of files taken (0 when the queue is drained)."""
        high_water, last_batch = self._state()
        pending = files if high_water is None else files.where(F.col("file_name") > high_water)
        names = [r["file_name"] for r in
                 pending.select("file_name").distinct().orderBy("file_name")
                 .limit(self.max_files).collect()]
        if not names:
            return 0
        batch_id = last_batch + 1
        started = datetime.now(timezone.utc)
        chosen = pending.where(F.col("file_name").isin(names))
        rows = self.transform(chosen).persist()
        try:
            write_batch(rows.drop("file_name"), self.table_path, batch_id,
                        sort_cols=self.sort_cols)
            counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_processed"))
            ended = datetime.now(timezone.utc)
            every = self.spark.createDataFrame([(n,) for n in names], "file_name string")
            log_rows = (every.join(counts, "file_name", "left")
                        .select("file_name",
                                F.coalesce("rows_processed", F.lit(0)).cast("long")
                                .alias("rows_processed"),
                                F.lit(PROCESSED).alias("status"),
                                F.lit(started).cast("timestamp").alias("processing_start_time"),
                                F.lit(ended).cast("timestamp").alias("processing_end_time")))
            write_batch(log_rows, self.log_path, batch_id)
        finally:
            rows.unpersist()
        return len(names)

    def run(self, files: DataFrame) -> None:
        """Ingest until no file after the high-water mark is left."""
        while self.run_once(files):
            pass

    def table(self) -> DataFrame:
        """Rows of committed batches only."""
        _, last = self._state()
        stored = self.spark.read.schema(_with_batch(self.schema)).parquet(self.table_path)
        return stored.where(F.col("batch_id") <= last).drop("batch_id")

    def ingest_log(self) -> DataFrame:
        return self.spark.read.schema(INGEST_LOG_STORED).parquet(self.log_path).drop("batch_id")


def file_ingest_report(ingest_log: DataFrame) -> DataFrame:
    """Rows, status and duration per ingested file, newest first."""
    return (ingest_log.select(
        "file_name", "rows_processed", "status", "processing_start_time",
        "processing_end_time",
        F.timestamp_diff("SECOND", F.col("processing_start_time"),
                         F.col("processing_end_time")).cast("long").alias("duration_s"))
        .orderBy(F.desc("processing_start_time"), "file_name"))


def unordered_file_stream(spark: SparkSession, folder: str, file_glob: str,
                          schema: StructType, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """New files under ``folder`` matching ``file_glob``, each once, any order.
    Adds ``source_file``, the landed file's name."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("_source_path", F.col("_metadata.file_path"))

