"""Ingestion of topic-shaped streams: decoding, dead letters, routing, replay.

A topic stream has the columns a Kafka source yields: ``topic, partition,
offset, timestamp, key, value``.  The same code runs on ``format('kafka')``
(with ``maxOffsetsPerTrigger`` bounding each batch) or on a folder of files
with those columns (``maxFilesPerTrigger`` or ``maxBytesPerTrigger``).

Exactly once, without transactions:

* every target is written per micro-batch into ``batch_id=N`` folders with
  dynamic partition overwrite, so a batch re-run after a failure replaces
  its own output;
* a message is identified by ``(topic, partition, offset)``.  Copies of a
  message inside one batch are dropped by ``dropDuplicates``; copies that
  arrive in a later batch are dropped by an anti-join with the keys already
  stored, kept in a ``_seen`` table partitioned by topic, partition and
  offset block.  The join on those columns lets dynamic partition pruning
  read only the blocks a batch touches, and no state grows in memory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from olapkit.session import ANY_AGE, table_path
from olapkit.sources import schemas
from olapkit.sources.schemas import (BINARY, INT, LONG, STRING, TIMESTAMP, DecimalType,
                                     _schema)
from olapkit.storage import (VersionedTable, committed_before, ensure_folder, gathered,
                             write_batch)

MESSAGE_KEY = ["topic", "partition", "offset"]
# Offsets per block of the seen-message index.
OFFSET_BLOCK = 1 << 20
# Stored bytes that one micro-batch of a table's files may hold.
BATCH_BYTES = 256 << 20
SEEN_SCHEMA = _schema(("topic", STRING), ("partition", INT), ("offset", LONG),
                      ("block", LONG), ("batch_id", LONG))


def topic_file_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                      max_files_per_trigger: int | None = None,
                      schema: StructType = schemas.TOPIC_MESSAGES,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A topic-shaped stream over Parquet files landing in ``folder``.  Batches are bounded by their
    number of files or, for files of any size, by their bytes."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def stored_table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files, whether it is one Parquet file or a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    folder, glob = (table_path(data_dir, name), "*") if status.isDirectory() else (data_dir, path.getName())
    return topic_file_stream(spark, folder, glob, max_files_per_trigger, schema, max_bytes_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, subscribe_pattern: str,
                 max_offsets_per_trigger: int = 1_048_576,
                 starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka stream; needs the Spark Kafka connector on the classpath."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribePattern", subscribe_pattern)
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
            .load())


# ---------------------------------------------------------------------------
# Sensor readings: CSV text ``readings_id,"YYYY-MM-DD HH:MM:SS",temperature``

_ID = r"^ *-?[0-9]+\z"
_TIME = r'^ *"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"\z'
_TEMP = r"^ *-?[0-9]{1,3}(\.[0-9]{1,2})?\z"


def decode_sensor_messages(messages: DataFrame) -> DataFrame:
    """Decodes sensor CSV messages; adds ``readings_id``, ``time``,
    ``temperature``, ``raw`` and ``error`` (NULL for a good message).

    A good message is valid UTF-8 holding exactly three comma-separated
    fields, each optionally preceded by spaces: a 32-bit integer id, a
    double-quoted valid UTC time and a decimal with at most 3 integer and 2
    fraction digits.
    """
    text = F.col("value").cast("string")
    fields = F.split(text, ",", -1)
    f1, f2, f3 = (F.try_element_at(fields, F.lit(i)) for i in (1, 2, 3))
    rid = F.when(f1.rlike(_ID), F.ltrim(f1).try_cast("int"))
    inner = F.regexp_extract(f2, r'"(.*)"', 1)
    t = F.when(f2.rlike(_TIME), F.try_to_timestamp(F.concat(inner, F.lit("Z")),
                                                   F.lit("yyyy-MM-dd HH:mm:ssX")))
    temp = F.when(f3.rlike(_TEMP), F.ltrim(f3).cast("decimal(5,2)"))
    n = F.size(fields)
    error = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty message"))
             .when(~F.is_valid_utf8(text), F.lit("value is not UTF-8 text"))
             .when(n != 3, F.concat(F.lit("expected 3 fields, found "), n.cast("string")))
             .when(rid.isNull(), F.lit("readings_id is not a 32-bit integer"))
             .when(t.isNull(), F.lit("time is not a quoted valid YYYY-MM-DD HH:MM:SS"))
             .when(temp.isNull(), F.lit("temperature is not a decimal(5,2) number")))
    return messages.select("*", rid.alias("readings_id"), t.alias("time"),
                           temp.alias("temperature"),
                           F.make_valid_utf8(text).alias("raw"),
                           error.alias("error"))


def readings_view(stored: DataFrame) -> DataFrame:
    """The readings table as users see it; ``date`` is computed at read."""
    return stored.select("readings_id", "time", "temperature",
                         F.to_date("time").alias("date"))


READINGS_STORED = _schema(
    ("readings_id", INT), ("time", TIMESTAMP), ("temperature", DecimalType(5, 2)),
    ("topic", STRING), ("partition", INT), ("offset", LONG), ("month", INT),
    ("batch_id", LONG))

DEAD_LETTER_SCHEMA = _schema(("topic", STRING), ("partition", INT), ("offset", LONG),
                             ("raw", STRING), ("error", STRING))
# Dead letters are published as JSON messages, one ``value`` per bad message.
DEAD_LETTER_STORED = _schema(("value", STRING), ("batch_id", LONG))


def new_messages(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The batch's messages not stored by an earlier batch, one per key.
    Only the index blocks of the batch's own offsets are read."""
    block = F.floor(F.col("offset") / OFFSET_BLOCK).cast("long").alias("block")
    msgs = batch.dropDuplicates(MESSAGE_KEY).select("*", block)
    # (topic, partition, block) triples of this batch: few per partition.
    touched = batch.select("topic", "partition", block).distinct().collect()
    spark = batch.sparkSession
    if not touched:
        return msgs
    wanted = spark.createDataFrame(touched, "topic string, partition int, block long")
    seen = (spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
            .where(committed_before(batch_id)
                   & F.col("block").isin(sorted({r["block"] for r in touched})))
            .join(F.broadcast(wanted), ["topic", "partition", "block"]))
    return msgs.join(seen.select(*MESSAGE_KEY, "block"), MESSAGE_KEY + ["block"], "left_anti")


def record_seen(msgs: DataFrame, seen_path: str, batch_id: int) -> None:
    folders = ["topic", "partition", "block"]
    write_batch(gathered(msgs.select(*MESSAGE_KEY, "block"), *folders), seen_path, batch_id, folders)


@dataclass
class SensorIngest:
    """Sensor topic ingestion into a readings table and a dead-letter target.

    ``root`` is a versioned table root; each generation holds ``readings``
    (partitioned by year-month, sorted by readings_id and time),
    ``dead_letters`` (JSON lines) and the ``_seen`` message index.
    """

    spark: SparkSession
    root: str
    query: StreamingQuery | None = field(default=None, repr=False)

    def __post_init__(self):
        self.table = VersionedTable(self.spark, self.root)

    def _generation(self) -> str:
        gen = self.table.current()
        if gen is None:
            gen = self.table.new_generation()
            self._prepare(gen)
            self.table.switch_to(gen, "created")
        return gen

    def _prepare(self, gen: str) -> None:
        ensure_folder(self.spark, f"{gen}/readings", READINGS_STORED)
        ensure_folder(self.spark, f"{gen}/_seen", SEEN_SCHEMA)
        ensure_folder(self.spark, f"{gen}/dead_letters", DEAD_LETTER_STORED)

    def batch_writer(self, gen: str) -> Callable[[DataFrame, int], None]:
        def process(batch: DataFrame, batch_id: int) -> None:
            msgs = new_messages(batch, f"{gen}/_seen", batch_id).persist()
            try:
                decoded = decode_sensor_messages(msgs)
                good = decoded.where(F.col("error").isNull()).select(
                    "readings_id", "time", "temperature", *MESSAGE_KEY,
                    ((F.year("time") * 100) + F.month("time")).alias("month"))
                write_batch(gathered(good), f"{gen}/readings", batch_id, ["month"],
                            ["readings_id", "time"])
                bad = decoded.where(F.col("error").isNotNull()).select(
                    F.to_json(F.struct(*MESSAGE_KEY, "raw", "error")).alias("value"))
                write_batch(gathered(bad), f"{gen}/dead_letters", batch_id)
                record_seen(msgs, f"{gen}/_seen", batch_id)
            finally:
                msgs.unpersist()
        return process

    def start(self, source: DataFrame, checkpoint: str | None = None,
              available_now: bool = True, processing_time: str | None = None
              ) -> StreamingQuery:
        gen = self._generation()
        writer = (source.writeStream.foreachBatch(self.batch_writer(gen))
                  .option("checkpointLocation", checkpoint or f"{gen}/_checkpoint"))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=processing_time or "10 seconds"))
        self.query = writer.start()
        return self.query

    def stop(self) -> None:
        if self.query is not None and self.query.isActive:
            self.query.stop()

    def replay(self, source: DataFrame) -> StreamingQuery:
        """Stops ingestion, empties the targets and re-reads from the start.

        Emptying is a switch to a fresh generation with a fresh checkpoint
        (no stored consumer position), so the rebuilt tables equal a clean
        first run; the previous generation is left for the operator.
        """
        self.stop()
        gen = self.table.new_generation()
        self._prepare(gen)
        self.table.switch_to(gen, "replay")
        writer = (source.writeStream.foreachBatch(self.batch_writer(gen))
                  .option("checkpointLocation", f"{gen}/_checkpoint")
                  .trigger(availableNow=True))
        self.query = writer.start()
        return self.query

    def readings(self) -> DataFrame:
        gen = self.table.current()
        if gen is None:
            return self.spark.createDataFrame([], schemas.SENSOR_READINGS)
        return readings_view(self.spark.read.schema(READINGS_STORED).parquet(f"{gen}/readings"))

    def dead_letters(self) -> DataFrame:
        gen = self.table.current()
        stored = self.spark.read.schema(DEAD_LETTER_STORED).parquet(f"{gen}/dead_letters")
        return stored.select(F.from_json("value", DEAD_LETTER_SCHEMA).alias("d")).select("d.*")


# ---------------------------------------------------------------------------
# Routing topics to tables of the same name

ROUTED_SCHEMA = _schema(
    ("partition", INT), ("offset", LONG), ("timestamp", TIMESTAMP), ("key", BINARY),
    ("value", BINARY), ("block", LONG), ("table_name", STRING), ("batch_id", LONG))


def _table_folder(topic: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9._-]+", topic):
        raise ValueError(f"topic name {topic!r} cannot name a table folder")
    return topic


@dataclass
class TopicRouter:
    """Copies every topic matching ``pattern`` (whole name, case-sensitive)
    into a raw table named after the topic, under ``root``."""

    spark: SparkSession
    root: str
    pattern: str = "readings.*"
    max_per_task: int = 1000

    def batch_writer(self) -> Callable[[DataFrame, int], None]:
        root = self.root.rstrip("/")

        def process(batch: DataFrame, batch_id: int) -> None:
            matching = batch.where(F.col("topic").rlike(f"^(?:{self.pattern})$"))
            msgs = new_messages(matching, f"{root}/_seen", batch_id).persist()
            try:
                # Bounded work per task: ranges of at most max_per_task messages.
                tasks = max(1, -(-msgs.count() // self.max_per_task))
                ranged = msgs.repartitionByRange(tasks, *MESSAGE_KEY)
                # One folder per topic: table_name=<topic>, created when first seen.
                write_batch(ranged.select("partition", "offset", "timestamp", "key", "value",
                                        "block", F.col("topic").alias("table_name")),
                            f"{root}/tables", batch_id, ["table_name"],
                            ["partition", "offset"])
                record_seen(msgs, f"{root}/_seen", batch_id)
            finally:
                msgs.unpersist()
        return process

    def start(self, source: DataFrame) -> StreamingQuery:
        ensure_folder(self.spark, f"{self.root}/_seen", SEEN_SCHEMA)
        ensure_folder(self.spark, f"{self.root}/tables", ROUTED_SCHEMA)
        return (source.writeStream.foreachBatch(self.batch_writer())
                .option("checkpointLocation", f"{self.root}/_checkpoint")
                .trigger(availableNow=True).start())

    def table(self, name: str) -> DataFrame:
        """The raw table of one topic."""
        return self.read_all().where(F.col("table_name") == _table_folder(name))

    def read_all(self) -> DataFrame:
        """Every routed row, tagged with the table that holds it."""
        stored = self.spark.read.schema(ROUTED_SCHEMA).parquet(f"{self.root}/tables")
        return stored.select("table_name", "partition", "offset", "timestamp", "key", "value")
