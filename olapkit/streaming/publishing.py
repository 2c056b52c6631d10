"""Publishing rows as JSON messages to an outgoing topic, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from olapkit.sources.schemas import INT, LONG, STRING, _schema
from olapkit.storage import committed_before, ensure_folder, write_batch
from olapkit.streaming.topics import MESSAGE_KEY, SEEN_SCHEMA, decode_sensor_messages, new_messages, record_seen

OUTGOING = _schema(("partition", INT), ("offset", LONG), ("key", STRING), ("value", STRING))
PUBLISHED_VALUE = ["topic", "partition", "offset", "readings_id", "time", "temperature"]


class ReadingPublisher:
    """Publishes the good messages of sensor topics to an outgoing topic of ``partitions`` partitions.

    All messages of a sensor go to one partition, where offsets rise from 0 without gaps.  A batch is
    one folder: if it is run again after a failure it gets the same offsets, as they follow from the
    batches before it, and replaces its own messages.  Messages that the source delivers
    again in a later batch are known by their position and left out."""

    def __init__(self, spark: SparkSession, root: str, partitions: int = 8):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), partitions
        ensure_folder(spark, f"{self.root}/_seen", SEEN_SCHEMA)
        ensure_folder(spark, f"{self.root}/_ends", _schema(("partition", INT), ("messages", LONG), ("batch_id", LONG)))

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = new_messages(batch, f"{self.root}/_seen", batch_id).persist()
        try:
            good = decode_sensor_messages(new).where(F.col("error").isNull()).select(
                F.pmod(F.xxhash64("readings_id"), F.lit(self.partitions)).cast("int").alias("to"),
                F.col("readings_id").cast("string").alias("key"), *MESSAGE_KEY,
                F.to_json(F.struct(*PUBLISHED_VALUE)).alias("value"))
            ends = (self.spark.read.parquet(f"{self.root}/_ends").where(committed_before(batch_id))
                    .groupBy(F.col("partition").alias("to")).agg(F.sum("messages").alias("before")))
            place = F.row_number().over(Window.partitionBy("to").orderBy(*MESSAGE_KEY)) - 1
            placed = (good.withColumn("place", place).join(ends, "to", "left")
                      .select(F.col("to").alias("partition"), (F.coalesce("before", F.lit(0)) + F.col("place"))
                              .cast("long").alias("offset"), "key", "value"))
            write_batch(placed, f"{self.root}/topic", batch_id, sort_cols=["partition", "offset"], file_format="json")
            write_batch(good.groupBy(F.col("to").alias("partition")).agg(F.count(F.lit(1)).alias("messages")),
                        f"{self.root}/_ends", batch_id)
            record_seen(new, f"{self.root}/_seen", batch_id)
        finally:
            new.unpersist()

    def run(self, messages: DataFrame) -> None:
        """Publish what the source holds; a later call goes on from there."""
        (messages.writeStream.foreachBatch(self.publish_batch)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def outgoing(self) -> DataFrame:
        """The outgoing topic: partition, offset, key and JSON value."""
        return self.spark.read.schema(OUTGOING).json(f"{self.root}/topic").select(*OUTGOING.names)


def read_published(topic: DataFrame, value: StructType) -> DataFrame:
    """Position and decoded value of each outgoing message."""
    return topic.select(F.col("partition").alias("out_partition"), F.col("offset").alias("out_offset"),
                        F.from_json("value", value).alias("own")).select("out_partition", "out_offset", "own.*")
