"""Unordered file queue: mirror each landed Parquet file once into a table.

The stream itself is a stream of file names.  Spark remembers every processed
path in its checkpoint, so a file is taken once whatever the arrival order, and
a file landing again under a processed name is skipped.  Each micro-batch reads
its files, writes their rows (all columns copied by name) into ``batch_id=N``
sorted by the given columns, then appends one ingest-log row per file, also for
files without rows.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from olapkit.session import ANY_AGE
from olapkit.sources.schemas import LONG
from olapkit.storage import ensure_folder, write_batch
from olapkit.streaming.file_queue import INGEST_LOG_STORED, PROCESSED


class FileMirror:
    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 sort_cols: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.sort_cols = list(sort_cols)
        ensure_folder(spark, self.table_path,
                      StructType(list(schema.fields) + [StructField("batch_id", LONG)]))
        ensure_folder(spark, self.log_path, INGEST_LOG_STORED)

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    @property
    def log_path(self) -> str:
        return f"{self.root}/ingest_log"

    def source(self, folder: str, glob: str = "*.parquet",
               max_files_per_trigger: int = 1000) -> DataFrame:
        """Names of new files below ``folder`` (searched recursively) matching ``glob``.  Their
        content is not read here."""
        files = (self.spark.readStream.format("binaryFile")
                 .schema("path string, modificationTime timestamp, length long, content binary")
                 .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
                 .option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger))
        return files.load(folder).select("path")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        started = datetime.now(timezone.utc)
        # At most maxFilesPerTrigger names.
        files = [r["path"] for r in batch.collect()]
        rows = (self.spark.read.schema(self.schema).parquet(*files)
                .withColumn("_file", F.col("_metadata.file_path")).persist())
        try:
            write_batch(rows.select(*[f.name for f in self.schema.fields]), self.table_path,
                        batch_id, sort_cols=self.sort_cols)
            ended = datetime.now(timezone.utc)
            counts = rows.groupBy(F.col("_file").alias("file_name")).agg(
                F.count(F.lit(1)).alias("rows_processed"))
            every = self.spark.createDataFrame([(f,) for f in files], "file_name string")
            log = every.join(counts, "file_name", "left").select(
                "file_name", F.coalesce("rows_processed", F.lit(0).cast("long")).alias("rows_processed"),
                F.lit(PROCESSED).alias("status"),
                F.lit(started).cast("timestamp").alias("processing_start_time"),
                F.lit(ended).cast("timestamp").alias("processing_end_time"))
            write_batch(log, self.log_path, batch_id)
        finally:
            rows.unpersist()

    def start(self, source: DataFrame) -> StreamingQuery:
        return (source.writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def table(self) -> DataFrame:
        stored = self.spark.read.schema(self.schema).parquet(self.table_path)
        return stored.select(*[f.name for f in self.schema.fields])

    def ingest_log(self) -> DataFrame:
        return self.spark.read.schema(INGEST_LOG_STORED).parquet(self.log_path).drop("batch_id")
