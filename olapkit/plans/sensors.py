"""Sensor readings: ingestion from the message topics and reports on them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from olapkit.operators.spans import active_spans
from olapkit.plans.common import as_utc, ts
from olapkit.plans.streams import table_stream
from olapkit.session import new_job_dir, use_utc
from olapkit.sources import schemas
from olapkit.sources.tables import read_table
from olapkit.streaming.closing import ClosingHours
from olapkit.streaming.publishing import ReadingPublisher, read_published
from olapkit.streaming.topics import MESSAGE_KEY, SensorIngest, decode_sensor_messages

SENSOR_TOPICS = ["readings", "readings_lab"]


def distinct_messages(messages: DataFrame, topics=SENSOR_TOPICS) -> DataFrame:
    """One row per message key of the sensor topics."""
    return messages.where(F.col("topic").isin(list(topics))).dropDuplicates(MESSAGE_KEY)


def good_readings(messages: DataFrame) -> DataFrame:
    """The readings that ingestion keeps, computed in one batch pass."""
    decoded = decode_sensor_messages(distinct_messages(messages))
    return decoded.where(F.col("error").isNull()).select("readings_id", "time", "temperature")


def sensor_monthly_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and month: number of readings and min, max and mean temperature."""
    return (readings.groupBy("readings_id", F.trunc("time", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"),
                 F.avg(F.col("temperature").cast("double")).alias("avg_temp")))


def dead_letter_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, dead letters and bad share."""
    decoded = decode_sensor_messages(distinct_messages(messages))
    return (decoded.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("error").isNotNull()).alias("dead_letters"))
            .withColumn("bad_share", F.col("dead_letters") / F.col("messages")))


def sensor_gaps(readings: DataFrame, threshold: timedelta = timedelta(hours=24),
                as_of: datetime | None = None) -> DataFrame:
    """Times of more than ``threshold`` without a reading, per sensor.  A sensor that is silent at
    ``as_of`` has a last gap without an end, counted up to then."""
    order = Window.partitionBy("readings_id").orderBy("span_start")
    gaps = active_spans(readings, ["readings_id"], "time", threshold).select(
        "readings_id", F.col("span_end").alias("gap_start"), F.lead("span_start").over(order).alias("gap_end"))
    until = F.coalesce("gap_end", ts(as_utc(as_of)))
    seconds = F.unix_seconds(until) - F.unix_seconds("gap_start")
    return gaps.withColumn("gap_seconds", seconds).where(until - F.col("gap_start") > F.lit(threshold))


def run_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sensor_gaps(good_readings(read_table(spark, data_dir, "reading_messages")))


def run_sensor_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sensor_monthly_stats(good_readings(read_table(spark, data_dir, "reading_messages")))


def run_dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dead_letter_summary(read_table(spark, data_dir, "reading_messages"))


def sensor_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored messages as a topic stream (files of ``reading_messages``) in batches bounded by bytes."""
    return (table_stream(spark, data_dir, "reading_messages", max_files_per_trigger)
            .where(F.col("topic").isin(SENSOR_TOPICS)))


def run_ingest_sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the stored sensor messages into a fresh readings table and
    returns the table read back."""
    use_utc(spark)
    job = SensorIngest(spark, new_job_dir(spark, "ingest_sensor_topic"))
    job.start(sensor_stream(spark, data_dir)).awaitTermination()
    return job.readings()


PUBLISHED = schemas._schema(
    ("topic", schemas.STRING), ("partition", schemas.INT), ("offset", schemas.LONG), ("readings_id", schemas.INT),
    ("time", schemas.TIMESTAMP), ("temperature", schemas.DecimalType(5, 2)))


def run_publish_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every good sensor message as JSON and returns the outgoing topic, decoded."""
    use_utc(spark)
    publisher = ReadingPublisher(spark, new_job_dir(spark, "publish_readings_json"))
    publisher.run(sensor_stream(spark, data_dir))
    return read_published(publisher.outgoing(), PUBLISHED)


def stored_disorder_hours(job: ClosingHours, messages: DataFrame) -> int:
    """How many hours earlier than what the stream has read before an on-time reading may close.

    A stream takes stored files by their modification time, those of one time in any order."""
    stored = messages.select("*", F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.file_modification_time").alias("landed"))
    closes = job.closes()
    files = (decode_sensor_messages(stored).where(F.col("error").isNull() & (F.col("timestamp") <= closes))
             .groupBy("file", "landed").agg(F.min(closes).alias("first"), F.max(closes).alias("last")))
    # One row per file: few enough for one ordered pass.
    before = F.max("last").over(Window.orderBy("landed").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    seconds = files.select((F.unix_seconds(before) - F.unix_seconds("first")).alias("s")).agg(F.max("s")).first()[0]
    return -(-(seconds or 0) // 3600)


def run_close_sensor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every sensor's hour from the readings that came before it closed."""
    use_utc(spark)
    job = ClosingHours(spark, new_job_dir(spark, "close_sensor_hours"))
    stored = read_table(spark, data_dir, "reading_messages").where(F.col("topic").isin(SENSOR_TOPICS))
    job.disorder = max(job.disorder, stored_disorder_hours(job, stored))
    messages = sensor_stream(spark, data_dir)
    job.publish(messages)
    job.set_aside(messages)
    job.finish(messages)
    return job.hours()


def replay_sensor_topic(spark: SparkSession, job: SensorIngest, source) -> DataFrame:
    """Stops ingestion, empties its targets, re-reads every message from the
    first offset and returns the rebuilt readings table."""
    job.replay(source).awaitTermination()
    return job.readings()


def route_topics(spark: SparkSession, data_dir: str, root: str,
                 pattern: str = "readings.*") -> DataFrame:
    """Copies every topic matching ``pattern`` into a raw table named after
    it; returns all routed rows tagged with their table."""
    from olapkit.streaming.topics import TopicRouter
    router = TopicRouter(spark, root, pattern)
    router.start(table_stream(spark, data_dir, "reading_messages")).awaitTermination()
    return router.read_all()


def run_route_topics_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return route_topics(spark, data_dir, new_job_dir(spark, "route_topics_to_tables"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the decoded readings and their reports.

_SENSOR_MESSAGES = """
(SELECT topic, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS sent, TRY(decode(value)) AS txt, value
 FROM reading_messages WHERE topic IN ('readings', 'readings_lab')
 QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, "partition", "offset") = 1)"""

_SENSOR_PATTERN = (r'^ *(-?[0-9]+), *"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})", '
                   r'*(-?[0-9]{1,3}(\.[0-9]{1,2})?)$')

SENSOR_DECODED_SQL = f"""
(SELECT topic, "partition", "offset", sent,
        TRY_CAST(regexp_extract(txt, '{_SENSOR_PATTERN}', 1) AS INTEGER) AS readings_id,
        try_strptime(regexp_extract(txt, '{_SENSOR_PATTERN}', 2), '%Y-%m-%d %H:%M:%S') AS time,
        TRY_CAST(regexp_extract(txt, '{_SENSOR_PATTERN}', 3) AS DECIMAL(5,2)) AS temperature,
        regexp_full_match(txt, '{_SENSOR_PATTERN}') AS shaped
 FROM {_SENSOR_MESSAGES})"""

_GOOD = "shaped AND readings_id IS NOT NULL AND time IS NOT NULL AND temperature IS NOT NULL"

INGEST_SENSOR_TOPIC_SQL = f"""
SELECT readings_id, time, temperature, CAST(time AS DATE) AS date
FROM {SENSOR_DECODED_SQL} WHERE {_GOOD}
"""

SENSOR_MONTHLY_STATS_SQL = f"""
SELECT readings_id, CAST(date_trunc('month', time) AS DATE) AS month, COUNT(*) AS readings,
       MIN(temperature) AS min_temp, MAX(temperature) AS max_temp,
       AVG(CAST(temperature AS DOUBLE)) AS avg_temp
FROM {SENSOR_DECODED_SQL} WHERE {_GOOD} GROUP BY ALL
"""

DEAD_LETTER_SUMMARY_SQL = f"""
SELECT topic, "partition", COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE NOT COALESCE({_GOOD}, FALSE)) AS dead_letters,
       COUNT(*) FILTER (WHERE NOT COALESCE({_GOOD}, FALSE)) / COUNT(*) AS bad_share
FROM {SENSOR_DECODED_SQL} GROUP BY ALL
"""

ROUTE_TOPICS_SQL = """
SELECT topic AS table_name, "partition", "offset", timestamp AT TIME ZONE 'UTC' AS timestamp,
       key, value
FROM reading_messages WHERE regexp_full_match(topic, 'readings.*')
QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

PUBLISHED_READINGS_SQL = f"""
SELECT topic, "partition", "offset", readings_id, time, temperature FROM {SENSOR_DECODED_SQL} WHERE {_GOOD}
"""

CLOSED_HOURS_SQL = f"""
SELECT readings_id, date_trunc('hour', time) AS hour, COUNT(*) AS readings, MIN(temperature) AS min_temp,
       MAX(temperature) AS max_temp, AVG(CAST(temperature AS DOUBLE)) AS avg_temp
FROM {SENSOR_DECODED_SQL} WHERE {_GOOD}
  AND sent <= date_trunc('hour', time) + INTERVAL 3 HOUR GROUP BY ALL
"""

SENSOR_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT readings_id, time FROM {SENSOR_DECODED_SQL} WHERE {_GOOD}),
g AS (SELECT readings_id, time AS gap_start, LEAD(time) OVER (PARTITION BY readings_id ORDER BY time) AS gap_end FROM t),
s AS (SELECT *, epoch(coalesce(gap_end, TIMESTAMP '2026-10-15 00:00:00')) - epoch(gap_start) AS gap_seconds FROM g)
SELECT readings_id, gap_start, gap_end, CAST(gap_seconds AS BIGINT) AS gap_seconds FROM s WHERE gap_seconds > 86400
"""
