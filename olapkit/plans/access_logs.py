"""Web access logs: parsing raw lines, name-ordered ingestion and reports.

Lines are in the combined log format::

    ip - - [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD url HTTP/1.1" status bytes "referer" "agent"

A line yields a row only if it matches the whole format with a non-empty
method; requests logged as ``"-"``, binary junk, truncated and empty lines
give nothing.  The time is converted to UTC with the line's own offset.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from olapkit.functions.logs import ACCESS_LINE, ACCESS_TIME, FIELD_SEP
from olapkit.operators.spans import with_spans
from olapkit.session import new_job_dir, use_utc
from olapkit.sources import schemas
from olapkit.sources.ordered_files import ordered_file_stream
from olapkit.sources.tables import read_table
from olapkit.storage import write_batch
from olapkit.streaming.file_queue import INGEST_LOG_STORED, PROCESSED, OrderedFileQueue, file_ingest_report
from olapkit.streaming.topics import stored_table_stream

def parse_access_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fully matching line: ip, date (UTC), method (case kept),
    url (request target), statusCode and browser (last quoted field).

    The pattern runs twice per line (match test, then one replacement that
    emits every field joined by a separator), not once per field."""
    line = F.col("line")
    matched = lines.where(line.rlike(ACCESS_LINE))
    joined = F.regexp_replace(line, ACCESS_LINE, FIELD_SEP.join(f"${i}" for i in range(1, 10)))
    single = F.array(*(F.regexp_extract(line, ACCESS_LINE, i) for i in range(1, 10)))
    parts = matched.select(*keep, F.when(line.contains(FIELD_SEP), single)
                           .otherwise(F.split(joined, FIELD_SEP)).alias("_f"))

    def field(i: int):
        return F.col("_f")[i - 1]

    parsed = parts.select(
        *keep,
        field(1).alias("ip"),
        F.try_to_timestamp(field(2), F.lit(ACCESS_TIME)).alias("date"),
        field(3).alias("method"),
        field(4).alias("url"),
        field(6).try_cast("int").alias("statusCode"),
        field(9).alias("browser"))
    return parsed.where(F.col("date").isNotNull() & F.col("statusCode").isNotNull())


def access_log_queue(spark: SparkSession, root: str,
                     max_files_per_batch: int = 1000) -> OrderedFileQueue:
    """Name-ordered ingestion of access-log files into a logs table sorted by
    url and date, with an ingest log."""
    def transform(files: DataFrame) -> DataFrame:
        return parse_access_lines(files, keep=("file_name",))
    return OrderedFileQueue(spark, root, schemas.ACCESS_LOGS, transform,
                            sort_cols=("url", "date"), max_files_per_batch=max_files_per_batch)


def ingest_access_logs(spark: SparkSession, access_lines: DataFrame, root: str) -> DataFrame:
    """Drains the queue of landed files and returns the logs table."""
    queue = access_log_queue(spark, root)
    queue.run(access_lines)
    return queue.table()


def run_ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest_access_logs(spark, read_table(spark, data_dir, "access_lines"),
                              new_job_dir(spark, "ingest_access_logs"))


def run_report_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    queue = access_log_queue(spark, new_job_dir(spark, "report_file_ingest"))
    queue.run(read_table(spark, data_dir, "access_lines"))
    return file_ingest_report(queue.ingest_log())


class LogFolder:
    """Loads the log files of a folder, once each in name order, into a logs table with an ingest log.

    ``run`` takes a stream of their lines (:func:`ordered_file_stream`) as far as it goes; the position
    is kept below ``root``, so a later run takes later files only.  A batch that is run again
    replaces its own rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        started = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        lines = batch.persist()
        rows = parse_access_lines(lines, keep=("file_name",)).persist()
        try:
            write_batch(rows.drop("file_name"), f"{self.root}/table", batch_id, sort_cols=("url", "date"))
            ended = F.lit(datetime.now(timezone.utc)).cast("timestamp")
            counts = lines.select("file_name", F.lit(0).alias("n")).distinct().union(rows.select("file_name", F.lit(1)))
            write_batch(counts.groupBy("file_name").agg(F.sum("n").alias("rows_processed")).select(
                "*", F.lit(PROCESSED).alias("status"), started.alias("processing_start_time"),
                ended.alias("processing_end_time")), f"{self.root}/ingest_log", batch_id)
        finally:
            rows.unpersist()
            lines.unpersist()

    def run(self, lines: DataFrame) -> None:
        (lines.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def table(self) -> DataFrame:
        return self.spark.read.schema(schemas.ACCESS_LOGS).parquet(f"{self.root}/table").drop("batch_id")

    def ingest_log(self) -> DataFrame:
        return self.spark.read.schema(INGEST_LOG_STORED).parquet(f"{self.root}/ingest_log")


def load_log_folder(spark: SparkSession, folder: str, root: str, glob: str = "*") -> DataFrame:
    """Loads what the folder holds now and returns the logs table."""
    job = LogFolder(spark, root)
    job.run(ordered_file_stream(spark, folder, glob))
    return job.table()


def access_status_by_hour(logs: DataFrame) -> DataFrame:
    """Per hour and status class (2xx, 4xx, ...): hits and distinct client addresses."""
    return (logs.groupBy(F.date_trunc("hour", "date").alias("hour"),
                         F.concat(F.substring(F.col("statusCode").cast("string"), 1, 1),
                                  F.lit("xx")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips")))


def access_top_urls(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs per UTC day, ties by URL.

    The per-day rank filter becomes a partial top-k before the shuffle, so
    each day ships at most ``k`` URLs per task."""
    per_url = logs.groupBy(F.to_date("date").alias("day"), "url").agg(
        F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("day").orderBy(F.desc("hits"), F.asc("url"))
    return (per_url.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "url", "hits"))


def access_sessions(logs: DataFrame, timeout: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Visits of each client, told apart by address and browser: a pause of more than ``timeout``
    starts a new one.  Requests are counted per URL first, so distinct URLs need no set per visit."""
    visit = ["ip", "browser", "session_start"]
    rows = with_spans(logs, ["ip", "browser"], "date", timeout).withColumnRenamed("span_start", "session_start")
    per_url = rows.groupBy(*visit, "url").agg(
        F.max("date").alias("last"), F.count("*").alias("hits"), F.count_if(F.col("statusCode") >= 400).alias("errors"))
    return per_url.groupBy(*visit).agg(
        F.max("last").alias("session_end"), F.sum("hits").alias("requests"), F.count("*").alias("urls"),
        F.sum("errors").alias("errors"))


def run_access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return access_sessions(parsed_access_logs(spark, data_dir))


def parsed_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_lines(read_table(spark, data_dir, "access_lines"))


def run_access_status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return access_status_by_hour(parsed_access_logs(spark, data_dir))


def run_access_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return access_top_urls(parsed_access_logs(spark, data_dir))


def live_row_count(spark: SparkSession, lines_stream: DataFrame, root: str,
                   refresh_seconds: int = 3) -> DataFrame:
    """Counts parsed access-log rows while lines stream in, refreshing every
    ``refresh_seconds``; returns the newest count once the stream is drained."""
    from olapkit.streaming.live import LiveRowCount
    counter = LiveRowCount(spark, root)
    query = counter.start(parse_access_lines(lines_stream), refresh_seconds)
    query.processAllAvailable()
    query.stop()
    return counter.current()


def run_live_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    lines = stored_table_stream(spark, data_dir, "access_lines", schemas.ACCESS_LINES)
    return live_row_count(spark, lines, new_job_dir(spark, "live_row_count"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the parsed logs and their reports.

_ACCESS_PATTERN = (r'^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} '
                   r'[+-][0-9]{4})\] "([^ "]+) ([^ ]+) ([^ "]+)" ([0-9]+) ([^ ]+) '
                   r'"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"$')

PARSED_ACCESS_SQL = f"""
(SELECT regexp_extract(line, '{_ACCESS_PATTERN}', 1) AS ip,
        try_strptime(regexp_extract(line, '{_ACCESS_PATTERN}', 2), '%d/%b/%Y:%H:%M:%S %z')
          AT TIME ZONE 'UTC' AS date,
        regexp_extract(line, '{_ACCESS_PATTERN}', 3) AS method,
        regexp_extract(line, '{_ACCESS_PATTERN}', 4) AS url,
        TRY_CAST(regexp_extract(line, '{_ACCESS_PATTERN}', 6) AS INTEGER) AS statusCode,
        regexp_extract(line, '{_ACCESS_PATTERN}', 9) AS browser
 FROM access_lines WHERE regexp_full_match(line, '{_ACCESS_PATTERN}'))"""

INGEST_ACCESS_LOGS_SQL = f"""
SELECT * FROM {PARSED_ACCESS_SQL} WHERE date IS NOT NULL AND statusCode IS NOT NULL
"""

ACCESS_STATUS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', date) AS hour, substr(CAST(statusCode AS VARCHAR), 1, 1) || 'xx'
         AS status_class, COUNT(*) AS hits, COUNT(DISTINCT ip) AS distinct_ips
FROM {PARSED_ACCESS_SQL} WHERE date IS NOT NULL AND statusCode IS NOT NULL GROUP BY ALL
"""

ACCESS_TOP_URLS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, url, hits FROM (
  SELECT day, url, hits, ROW_NUMBER() OVER (PARTITION BY day ORDER BY hits DESC, url) AS rank
  FROM (SELECT CAST(date AS DATE) AS day, url, COUNT(*) AS hits
        FROM {PARSED_ACCESS_SQL} WHERE date IS NOT NULL AND statusCode IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 10
"""

ACCESS_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM {PARSED_ACCESS_SQL} WHERE date IS NOT NULL AND statusCode IS NOT NULL),
g AS (SELECT *, date - LAG(date) OVER (PARTITION BY ip, browser ORDER BY date) > INTERVAL 30 MINUTE AS later FROM r),
s AS (SELECT *, COUNT(*) FILTER (WHERE later) OVER (PARTITION BY ip, browser ORDER BY date) AS n FROM g)
SELECT ip, browser, MIN(date) AS session_start, MAX(date) AS session_end, COUNT(*) AS requests,
       COUNT(DISTINCT url) AS urls, COUNT(*) FILTER (WHERE statusCode >= 400) AS errors
FROM s GROUP BY ip, browser, n
"""

LIVE_ROW_COUNT_SQL = f"""
SELECT COUNT(*) AS row_count FROM {PARSED_ACCESS_SQL}
WHERE date IS NOT NULL AND statusCode IS NOT NULL
"""
