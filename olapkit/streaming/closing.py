"""Hourly figures that are published once, when their hour is closed, and never revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.sources.schemas import DOUBLE, INT, LONG, TIMESTAMP, DecimalType, _schema
from olapkit.storage import ensure_folder, write_batch
from olapkit.streaming.topics import MESSAGE_KEY, SEEN_SCHEMA, decode_sensor_messages, new_messages, record_seen

READING = ["readings_id", "time", "temperature", "timestamp", *MESSAGE_KEY]
CLOSED_SCHEMA = _schema(
    ("readings_id", INT), ("hour", TIMESTAMP), ("readings", LONG), ("min_temp", DecimalType(5, 2)),
    ("max_temp", DecimalType(5, 2)), ("avg_temp", DOUBLE))
#: Closing time of the row that ends a stream: later than that of any hour.
END_OF_INPUT = "9999-01-01 00:00:00"


class ClosingHours:
    """Temperatures by sensor and hour from a stream of sensor messages.

    An hour closes ``grace_hours`` after its end.  A reading whose message was stored by then is on
    time and counts; later ones go to a side table.  The figures of an hour are written when the
    stream has moved past its closing by an event-time watermark; from then on Spark keeps no state
    for it.  The watermark waits for messages that reach the stream up to ``disorder_hours`` after
    later ones, as the partitions of a topic are not read in step.  An on-time message that comes
    with a larger delay than that finds its hour published and is left out."""

    def __init__(self, spark: SparkSession, root: str, grace_hours: int = 2, disorder_hours: int = 6):
        self.spark, self.root = spark, root.rstrip("/")
        self.grace, self.disorder = grace_hours, disorder_hours

    def closes(self) -> Column:
        return F.date_trunc("hour", "time") + F.make_dt_interval(hours=F.lit(1 + self.grace))

    def publish(self, messages: DataFrame) -> None:
        """Process what the stream holds now; a later call goes on from there."""
        schema = messages.schema
        ensure_folder(self.spark, f"{self.root}/end", schema)
        ends = self.spark.readStream.schema(schema).parquet(f"{self.root}/end")
        decoded = decode_sensor_messages(messages.unionByName(ends)).withColumn("closes", self.closes())
        ended = F.col("topic").isNull()
        on_time = decoded.where(ended | (F.col("error").isNull() & (F.col("timestamp") <= F.col("closes"))))
        # A message names an hour that closes up to 1 + grace hours after it was sent.
        delay = f"{1 + self.grace + self.disorder} hours"
        on_time = on_time.withColumn("closes", F.when(ended, F.lit(END_OF_INPUT).cast("timestamp"))
                                     .otherwise(F.col("closes"))).withWatermark("closes", delay)
        once = on_time.dropDuplicates([*MESSAGE_KEY, "closes"])
        hours = once.groupBy("readings_id", "closes").agg(
            F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"), F.avg(F.col("temperature").cast("double")).alias("avg_temp"))
        hours = hours.where(F.col("closes") < F.lit(END_OF_INPUT).cast("timestamp")).withColumn(
            "hour", F.col("closes") - F.make_dt_interval(hours=F.lit(1 + self.grace)))
        query = (hours.select(*CLOSED_SCHEMA.names).writeStream.format("parquet").outputMode("append")
                 .option("path", f"{self.root}/hours").option("checkpointLocation", f"{self.root}/_hours")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def set_aside(self, messages: DataFrame) -> None:
        """Write each reading that came after its hour had closed to the side table, once."""
        ensure_folder(self.spark, f"{self.root}/_seen", SEEN_SCHEMA)
        decoded = decode_sensor_messages(messages).withColumn("closes", self.closes())
        late = decoded.where(F.col("error").isNull() & (F.col("timestamp") > F.col("closes"))).select(*READING)

        def write(batch: DataFrame, batch_id: int) -> None:
            new = new_messages(batch, f"{self.root}/_seen", batch_id).persist()
            try:
                write_batch(new.select(*READING), f"{self.root}/late", batch_id)
                record_seen(new, f"{self.root}/_seen", batch_id)
            finally:
                new.unpersist()

        (late.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.root}/_late")
         .trigger(availableNow=True).start().awaitTermination())

    def finish(self, messages: DataFrame) -> None:
        """Close all hours: the input has ended."""
        schema = messages.schema
        self.spark.createDataFrame([tuple(None for _ in schema)], schema).write.mode("append").parquet(f"{self.root}/end")
        self.publish(messages)

    def hours(self) -> DataFrame:
        return self.spark.read.schema(CLOSED_SCHEMA).parquet(f"{self.root}/hours")

    def late_readings(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/late").drop("batch_id")
