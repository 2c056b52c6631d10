"""Batching of many tiny inserts into few large files.

Clients land each insert as a small file in a spool folder (an insert is
acknowledged once its file is durable).  A stream with a timed trigger picks
up what landed during the flush interval, bounded by ``max_bytes`` a flush, and writes it as a few large files sized by ``target_file_rows``.
The stream checkpoint records which spool files were flushed, so a restart
neither loses nor repeats an insert.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from olapkit.session import ANY_AGE
from olapkit.sources.schemas import LONG
from olapkit.storage import ensure_folder, write_batch


WHOLE_FILE = "path string, modificationTime timestamp, length long, content binary"

#: By default Spark plans for large files: it lists a batch's files with a task for each, up to 10,000,
#: and counts every file as 4 MB, so that a task reads 32 of them.
FOR_TINY_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.files.openCostInBytes": "64k",
}


def session_for_tiny_files(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, except for those that deal with many tiny files."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **FOR_TINY_FILES}.items():
        if session.conf.get(name, None) != value:
            try:
                session.conf.set(name, value)
            except AnalysisException as error:
                # Settings of the application hold for all its sessions, whatever a session says.
                if error.getCondition() not in ("CANNOT_MODIFY_CONFIG", "CANNOT_MODIFY_STATIC_CONFIG"):
                    raise
    return session


class InsertBatcher:
    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 target_file_rows: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.target_file_rows = target_file_rows
        ensure_folder(spark, self.table_path,
                      StructType(list(schema.fields) + [StructField("batch_id", LONG)]))

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    def spool_stream(self, spool: str, max_bytes: int = 256 << 20,
                     file_format: str = "parquet") -> DataFrame:
        """The inserts landed in ``spool``, one a file.  Those in JSON, a row a line and uncompressed,
        are read as whole files: Spark's line reader sets up a Hadoop job for each file, which takes ten times as
        long as reading it.  An insert that cannot be read stops the stream and stays in the spool."""
        whole = file_format == "json"
        files = (session_for_tiny_files(self.spark).readStream.schema(WHOLE_FILE if whole else self.schema)
                 .format("binaryFile" if whole else file_format)
                 .option("maxBytesPerTrigger", max_bytes)
                 .option("maxFileAge", ANY_AGE)
                 .option("recursiveFileLookup", "true").load(spool))
        if not whole:
            return files
        lines = files.select(F.explode(F.split(F.col("content").cast("string"), "\r?\n")).alias("line"))
        return (lines.where(F.trim("line") != "")
                .select(F.from_json("line", self.schema, {"mode": "FAILFAST"}).alias("row")).select("row.*"))

    def flush(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            n = rows.count()
            files = max(1, -(-n // self.target_file_rows))
            write_batch(rows.coalesce(files), self.table_path, batch_id)
        finally:
            rows.unpersist()

    def start(self, source: DataFrame, flush_seconds: int = 10,
              drain: bool = False) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(self.flush)
                  .option("checkpointLocation", f"{self.root}/_checkpoint"))
        writer = (writer.trigger(availableNow=True) if drain
                  else writer.trigger(processingTime=f"{flush_seconds} seconds"))
        return writer.start()

    def table(self) -> DataFrame:
        stored = self.spark.read.schema(self.schema).parquet(self.table_path)
        return stored.select(*[f.name for f in self.schema.fields])
