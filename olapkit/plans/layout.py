"""Layout and lifecycle jobs on stored tables: sorted daily partitions, a
copy sorted on another key, data-skipping indexes, retention, tiering,
backup, compaction and a storage inventory.

Daily partitions are plain Parquet folders.  Jobs that replace stored data run on
:class:`~olapkit.storage.PartitionedTable` or :class:`~olapkit.storage.VersionedTable`
locations: new data is written before the table is switched to it.  Retention and
tiering then delete the folders they replaced, as far as the same table object wrote them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import Sequence

import sys

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.functions.text import has_token, token_array
from olapkit.operators.merge import replacing_final
from olapkit.plans.common import as_utc, read_log, ts
from olapkit.session import new_job_dir, use_utc
from olapkit.sources import schemas
from olapkit.sources.schemas import LONG, STRING, _schema
from olapkit.storage import PartitionedTable, VersionedTable

QUERY_LOG_SORT = ("normalized_query_hash", "event_time")

# Functions of this module that run in Python workers travel by value, so
# executors need only pyarrow and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ---------------------------------------------------------------------------
# Sorted daily partitions


def write_daily(query_log: DataFrame, path: str, sort_cols: Sequence[str] = QUERY_LOG_SORT,
                max_records_per_file: int = 0) -> None:
    """Adds the log to a Parquet table with one folder per ``event_date``, zstd-compressed and sorted by
    fingerprint and time.  Ranges of the sort key are dealt to tasks, so a large day has several
    files that follow each other."""
    (query_log.repartitionByRange("event_date", *sort_cols).sortWithinPartitions("event_date", *sort_cols)
     .write.mode("append").option("compression", "zstd").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("event_date").parquet(path))


def read_between(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Log rows of a time range; folders of other days are not opened."""
    return between_times(spark.read.schema(schemas.QUERY_LOG).parquet(path), start, end)


def query_log_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, "event_date", schemas.QUERY_LOG)


def write_sorted_partitions(query_log: DataFrame, table: PartitionedTable,
                            sort_cols: Sequence[str] = QUERY_LOG_SORT,
                            compression: str = "zstd",
                            max_records_per_file: int | None = None) -> None:
    """Writes the log as one folder per ``event_date``, sorted by
    fingerprint and time within each, zstd-compressed."""
    table.write_partitions(query_log, sort_cols=sort_cols, compression=compression,
                           max_records_per_file=max_records_per_file)


def between_times(df: DataFrame, start: datetime, end: datetime,
                  time_col: str = "event_time", date_col: str = "event_date") -> DataFrame:
    """A time-range filter that also prunes the date partitions it implies."""
    return df.where(F.col(time_col).between(ts(start), ts(end))
                    & F.col(date_col).between(F.lit(start.astimezone(timezone.utc).date()),
                                              F.lit(end.astimezone(timezone.utc).date())))


def rows_per_partition(df: DataFrame, column: str = "event_date") -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def run_write_sorted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    path = new_job_dir(spark, "write_sorted_partitions")
    write_daily(read_log(spark, data_dir), path)
    return rows_per_partition(spark.read.schema(schemas.QUERY_LOG).parquet(path))


# ---------------------------------------------------------------------------
# A second copy sorted by user


class SortedCopy:
    """A base table and a copy of it sorted on other columns, kept in step:
    the copy is backfilled once and every later append goes to both."""

    def __init__(self, spark: SparkSession, root: str, schema, sort_cols: Sequence[str]):
        self.spark = spark
        self.base = VersionedTable(spark, f"{root}/base")
        self.copy = VersionedTable(spark, f"{root}/copy")
        self.schema = schema
        self.sort_cols = list(sort_cols)

    def backfill(self, rows: DataFrame) -> None:
        base_gen, copy_gen = self.base.new_generation(), self.copy.new_generation()
        rows.write.mode("append").parquet(base_gen)
        self._write_sorted(self.spark.read.schema(self.schema).parquet(base_gen), copy_gen)
        self.base.switch_to(base_gen, "backfill")
        self.copy.switch_to(copy_gen, "backfill")

    def _write_sorted(self, rows: DataFrame, path: str) -> None:
        (rows.repartitionByRange(*self.sort_cols).sortWithinPartitions(*self.sort_cols)
         .write.mode("append").option("compression", "zstd").parquet(path))

    def append(self, rows: DataFrame) -> None:
        """Appends to the base and, sorted, to the copy."""
        rows = rows.persist()
        try:
            rows.write.mode("append").parquet(self.base.current())
            self._write_sorted(rows, self.copy.current())
        finally:
            rows.unpersist()

    def read_copy(self) -> DataFrame:
        return self.copy.read(self.schema)

    def for_user(self, user: str) -> DataFrame:
        """Rows of one user, read from the copy: min/max statistics of the
        sorted files let the scan skip the others."""
        return self.read_copy().where(F.col("user") == user)


def run_build_sorted_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SortedCopy(spark, new_job_dir(spark, "build_sorted_copy"), schemas.QUERY_LOG,
                     ["user", "event_time"])
    job.backfill(read_log(spark, data_dir))
    return job.read_copy().groupBy("user").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# Set index: distinct values per block, skipping blocks that cannot match

INDEX_SET_SCHEMA = _schema(("block", STRING), ("value", LONG), ("too_many", LONG))


def build_set_index(stored: DataFrame, column: str, cap: int = 100) -> DataFrame:
    """Per stored file (block): its distinct values of ``column``, or one
    marker row (``too_many = 1``) when it holds more than ``cap``.

    Pairs are made distinct first, then counted per block, so no block's
    values are gathered into one list."""
    pairs = (stored.select(F.col("_metadata.file_path").alias("block"),
                           F.col(column).alias("value")).distinct())
    sizes = pairs.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    small = (pairs.join(sizes.where(F.col("n") <= cap), "block")
             .select("block", "value", F.lit(0).cast("long").alias("too_many")))
    large = sizes.where(F.col("n") > cap).select(
        "block", F.lit(None).cast("long").alias("value"), F.lit(1).cast("long").alias("too_many"))
    return small.unionByName(large)


def read_but(stored: DataFrame, skipped: DataFrame) -> tuple[DataFrame, dict]:
    """Rows of every stored file but those named in ``skipped.block``, which the scan leaves
    unopened, and a report of files read and skipped.  A file that is not named, such as one
    written after the index, is always read."""
    # File names only, which the table's own file listing holds on the driver as well.
    names = [r["block"] for r in skipped.select("block").collect()]
    total = len(stored.inputFiles())
    report = {"blocks_total": total, "blocks_read": total - len(names), "blocks_skipped": len(names)}
    return stored.where(~F.col("_metadata.file_path").isin(names)), report


def most_frequent(df: DataFrame, column: str, k: int) -> list:
    rows = (df.groupBy(column).count().orderBy(F.desc("count"), F.asc(column))
            .limit(k).collect())
    return [r[column] for r in rows]


def search_set_index(stored: DataFrame, index: DataFrame, values: Sequence[int],
                     column: str = "normalized_query_hash") -> tuple[DataFrame, dict]:
    """Rows with ``column IN values``, and a report of blocks read and skipped.

    ``index`` is the stored result of :func:`build_set_index`, built once for any number of
    searches.  A block is skipped only if its recorded set holds none of the values."""
    hit = (F.col("too_many") == 1) | F.col("value").isin(list(values))
    skipped = (index.groupBy("block").agg(F.coalesce(F.max(hit), F.lit(False)).alias("hit"))
               .where(~F.col("hit")))
    rows, report = read_but(stored, skipped)
    return rows.where(F.col(column).isin(list(values))), report


def run_skip_index_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the two most frequent fingerprints, found through the index."""
    use_utc(spark)
    root = new_job_dir(spark, "skip_index_set")
    column = "normalized_query_hash"
    (read_log(spark, data_dir).repartitionByRange("event_date", *QUERY_LOG_SORT)
     .sortWithinPartitions("event_date", *QUERY_LOG_SORT).write.parquet(f"{root}/blocks"))
    stored = spark.read.schema(schemas.QUERY_LOG).parquet(f"{root}/blocks")
    build_set_index(stored, column).write.parquet(f"{root}/index")
    index = spark.read.schema(INDEX_SET_SCHEMA).parquet(f"{root}/index")
    rows, _ = search_set_index(stored, index, most_frequent(stored, column, 2))
    return rows.select("query_id", "type", column)


# ---------------------------------------------------------------------------
# Token Bloom filter per block

TOKEN_INDEX_SCHEMA = _schema(("block", STRING), ("word", LONG), ("bits", LONG))


def _bit_positions(token, filter_bits: int, hashes: int) -> list:
    return [F.pmod(F.xxhash64(token, F.lit(seed)), F.lit(filter_bits)) for seed in range(hashes)]


def build_token_index(stored: DataFrame, column: str, filter_bytes: int = 256,
                      hashes: int = 2) -> DataFrame:
    """Per stored file: a Bloom filter of the tokens of ``column`` (bit
    words of 64 bits, ``hashes`` seeded hash positions per token)."""
    bits = filter_bytes * 8
    tokens = (stored.select(F.col("_metadata.file_path").alias("block"),
                            F.explode(F.array_distinct(token_array(column))).alias("token"))
              .distinct())
    positions = tokens.select("block", F.explode(F.array(*_bit_positions(
        F.col("token"), bits, hashes))).alias("pos"))
    return (positions.groupBy("block", F.floor(F.col("pos") / 64).cast("long").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(pos % 64 as int))")).alias("bits")))


def token_search(stored: DataFrame, index: DataFrame, column: str, token: str,
                 filter_bytes: int = 256, hashes: int = 2) -> tuple[DataFrame, dict]:
    """Rows whose ``column`` holds ``token`` as a whole token, and a report of blocks read and
    skipped.

    ``index`` is the stored result of :func:`build_token_index` with the same filter size, built
    once for any number of searches.  A block is skipped if its filter lacks a bit of the token."""
    positions = _bit_positions(F.lit(token), filter_bytes * 8, hashes)
    probe = (stored.sparkSession.range(1).select(F.explode(F.array_distinct(F.array(*positions))).alias("pos"))
             .select(F.floor(F.col("pos") / 64).cast("long").alias("word"),
                     F.expr("shiftleft(1L, cast(pos % 64 as int))").alias("mask")))
    found = F.count(F.when(F.col("bits").bitwiseAND(F.col("mask")) != 0, 1))
    skipped = (index.join(F.broadcast(probe), "word", "left").groupBy("block")
               .agg(found.alias("found")).where(F.col("found") < probe.count()))
    rows, report = read_but(stored, skipped)
    return rows.where(has_token(column, token)), report


def substring_search(spark: SparkSession, table_path: str, schema, column: str, text: str,
                     columns: Sequence[str]) -> DataFrame:
    """``LIKE '%text%'``: a token filter cannot help, every block is read."""
    return (spark.read.schema(schema).parquet(table_path)
            .where(F.col(column).contains(text)).select(*columns))


def run_token_search_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines about memory limits, found through the token filters."""
    use_utc(spark)
    root = new_job_dir(spark, "token_search_text_log")
    (read_log(spark, data_dir, "text_log").repartitionByRange("event_time")
     .sortWithinPartitions("event_time").write.parquet(f"{root}/blocks"))
    stored = spark.read.schema(schemas.TEXT_LOG).parquet(f"{root}/blocks")
    build_token_index(stored, "message").write.parquet(f"{root}/index")
    index = spark.read.schema(TOKEN_INDEX_SCHEMA).parquet(f"{root}/index")
    rows, _ = token_search(stored, index, "message", "MEMORY")
    return rows.select("host", "event_time_microseconds", "message")


# ---------------------------------------------------------------------------
# Retention, tiering, backup


def expire_rows(table: PartitionedTable, as_of: datetime, retention_days: int,
                date_col: str = "event_date") -> dict:
    """Removes rows whose ``date + retention_days <= date(as_of)``.

    Partitions whose rows all expire are dropped from the table; partitions
    holding both kinds are rewritten without the expired rows (a new version
    written before the switch); other partitions are untouched.  The replaced
    files are deleted after the switch if ``table`` wrote them; ``removed``
    lists their folders."""
    cutoff = as_utc(as_of).date() - timedelta(days=retention_days)
    rows = table.read()
    expired = F.col(date_col) <= F.lit(cutoff)
    spans = (rows.groupBy(F.col(table.column).cast("string").alias("p"))
             .agg(F.min(F.when(expired, 1).otherwise(0)).alias("all_expired"),
                  F.max(F.when(expired, 1).otherwise(0)).alias("any_expired")).collect())
    drop = [r["p"] for r in spans if r["all_expired"] == 1]
    rewrite = [r["p"] for r in spans if r["any_expired"] == 1 and r["all_expired"] == 0]
    if rewrite:
        keep = rows.where(F.col(table.column).cast("string").isin(rewrite) & ~expired)
        table.write_partitions(keep, sort_cols=QUERY_LOG_SORT)
    table.drop_partitions(drop)
    return {"dropped": drop, "rewritten": rewrite, "removed": table.remove_replaced()}


def run_expire_rows_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    table = query_log_table(spark, new_job_dir(spark, "expire_rows_ttl"))
    write_sorted_partitions(read_log(spark, data_dir), table)
    expire_rows(table, datetime(2026, 11, 5, tzinfo=timezone.utc), 30)
    return rows_per_partition(table.read())


# Default age rules: (minimum age in days, volume); the largest matching age wins.
DEFAULT_TIER_RULES = [(3, "warm"), (10, "cold")]


def volume_for_age(age_days: F.Column, rules: Sequence[tuple[int, str]],
                   default: str = "default") -> F.Column:
    out = F.lit(default)
    for min_age, volume in sorted(rules):
        out = F.when(age_days >= min_age, F.lit(volume)).otherwise(out)
    return out


def apply_tiers(table: PartitionedTable, as_of: datetime,
                rules: Sequence[tuple[int, str]] = DEFAULT_TIER_RULES) -> list:
    """Moves each partition to the volume its age rule names.  A partition
    already on its volume is not touched, so rerunning after a rule change
    moves only what the change affects.  The copy on the old volume is deleted
    once the new one is live, if ``table`` wrote it.  Returns the moves made."""
    as_of_day = as_utc(as_of).date()
    live = table.live().withColumn(
        "target", volume_for_age(F.datediff(F.lit(as_of_day),
                                            F.col("partition").cast("date")), rules))
    # One row per partition: bounded by the number of partitions.
    moves = live.where(F.col("volume") != F.col("target")).collect()
    rows = table.read()
    for target in sorted({m["target"] for m in moves}):
        parts = [m["partition"] for m in moves if m["target"] == target]
        table.write_partitions(rows.where(F.col(table.column).cast("string").isin(parts)),
                               volume=target, sort_cols=QUERY_LOG_SORT)
    table.remove_replaced()
    return [(m["partition"], m["volume"], m["target"]) for m in moves]


def run_tier_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    table = query_log_table(spark, new_job_dir(spark, "tier_by_age"))
    write_sorted_partitions(read_log(spark, data_dir), table)
    apply_tiers(table, datetime(2026, 10, 15, tzinfo=timezone.utc))
    return (table.read(with_location=True).groupBy("event_date")
            .agg(F.first("_volume").alias("volume"), F.count(F.lit(1)).alias("row_count")))


def _canonical(df: DataFrame) -> DataFrame:
    """Rows in a comparable form: maps become key-sorted entry arrays."""
    from pyspark.sql.types import MapType
    return df.select(*[F.array_sort(F.map_entries(F.col(f.name))).alias(f.name)
                       if isinstance(f.dataType, MapType) else F.col(f.name)
                       for f in df.schema.fields])


def checksum(df: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes: equal for equal multisets, in one pass."""
    rows = _canonical(df)
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(
        F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in rows.columns]))
        .cast("decimal(38,0)"))).first())


def backup_partition(stored: DataFrame, partition: date, target: str,
                     column: str = "event_date") -> DataFrame:
    """Copies one partition of a stored table to ``target`` as plain Parquet, rereads it and
    compares its checksum with that of the source partition."""
    source = stored.where(F.col(column) == F.lit(partition))
    source.write.mode("append").option("compression", "zstd").parquet(target)
    spark = stored.sparkSession
    reread = spark.read.schema(stored.schema).parquet(target)
    copied = checksum(reread)
    return spark.createDataFrame([(partition, copied[0], copied == checksum(source))],
                                 "partition date, row_count bigint, verified boolean")


def run_backup_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = new_job_dir(spark, "backup_partition")
    write_daily(read_log(spark, data_dir), f"{root}/table")
    stored = spark.read.schema(schemas.QUERY_LOG).parquet(f"{root}/table")
    return backup_partition(stored, date(2026, 10, 7), f"{root}/backup/event_date=2026-10-07")


# ---------------------------------------------------------------------------
# Storage inventory from Parquet footers

INVENTORY_SCHEMA = _schema(("file_path", STRING), ("rows", LONG), ("compressed_bytes", LONG),
                           ("uncompressed_bytes", LONG))


def _footer_sizes(batches):
    import pandas as pd
    for pdf in batches:
        out = []
        for path in pdf["file_path"]:
            store, name = FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                meta = pq.ParquetFile(file).metadata
            comp = unc = 0
            for g in range(meta.num_row_groups):
                rg = meta.row_group(g)
                for c in range(rg.num_columns):
                    col = rg.column(c)
                    comp += col.total_compressed_size
                    unc += col.total_uncompressed_size
            out.append((path, meta.num_rows, comp, unc))
        yield pd.DataFrame(out, columns=["file_path", "rows", "compressed_bytes",
                                         "uncompressed_bytes"])


def table_inventory(stored: DataFrame, partition_col: str) -> DataFrame:
    """One row per data file: partition, path, rows, size on disk and the
    compressed and raw sizes of its column chunks (read from footers on the
    executors; only the file list is distributed)."""
    files = (stored.select(F.col("_metadata.file_path").alias("file_path"),
                           F.col("_metadata.file_size").alias("bytes"),
                           F.col(partition_col).alias("partition")).distinct())
    footers = files.select("file_path").mapInPandas(_footer_sizes, INVENTORY_SCHEMA)
    return (files.join(footers, "file_path")
            .select("partition", "file_path", "rows", "bytes", "compressed_bytes",
                    "uncompressed_bytes"))


def run_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    path = new_job_dir(spark, "table_inventory")
    write_daily(read_log(spark, data_dir), path, max_records_per_file=200)
    return table_inventory(spark.read.schema(schemas.QUERY_LOG).parquet(path), "event_date")


# ---------------------------------------------------------------------------
# Compaction with the keep-latest policy

STORY_KEY = "id"
STORY_VERSION = "update_time"


def compact_replacing(table: VersionedTable, schema, key: str, version: str,
                      target_file_rows: int = 1_000_000) -> DataFrame:
    """Rewrites the live generation into few large files, keeping the latest
    version per key (NULL keys dropped).  Verifies the new generation holds
    one row per distinct key before switching the table to it."""
    spark = table.spark
    current = table.read(schema)
    merged = replacing_final(current, key, version,
                             columns=[f.name for f in schema.fields])
    expected = current.where(F.col(key).isNotNull()).select(key).distinct().count()
    files = max(1, -(-expected // target_file_rows))
    gen = table.new_generation()
    (merged.repartitionByRange(files, key).sortWithinPartitions(key)
     .write.mode("append").option("compression", "zstd").parquet(gen))
    written = spark.read.schema(schema).parquet(gen)
    if written.count() != expected:
        raise RuntimeError("compacted generation does not hold one row per key; not switched")
    table.switch_to(gen, "compacted")
    return table.read(schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of what the jobs above leave readable.

WRITE_SORTED_PARTITIONS_SQL = """
SELECT event_date, COUNT(*) AS row_count FROM query_log GROUP BY 1
"""

BUILD_SORTED_COPY_SQL = """
SELECT "user", COUNT(*) AS row_count FROM query_log GROUP BY 1
"""

SKIP_INDEX_SET_SQL = """
WITH top AS (SELECT normalized_query_hash FROM query_log GROUP BY 1
             ORDER BY COUNT(*) DESC, normalized_query_hash LIMIT 2)
SELECT query_id, type, normalized_query_hash FROM query_log JOIN top USING (normalized_query_hash)
"""

TOKEN_SEARCH_TEXT_LOG_SQL = """
SELECT host, event_time_microseconds AT TIME ZONE 'UTC' AS event_time_microseconds, message
FROM text_log WHERE regexp_matches(message, '(^|[^A-Za-z0-9])MEMORY([^A-Za-z0-9]|$)')
"""

EXPIRE_ROWS_TTL_SQL = """
SELECT event_date, COUNT(*) AS row_count FROM query_log
WHERE event_date + INTERVAL 30 DAY > DATE '2026-11-05' GROUP BY 1
"""

TIER_BY_AGE_SQL = """
SELECT event_date,
       CASE WHEN DATE '2026-10-15' - event_date >= 10 THEN 'cold'
            WHEN DATE '2026-10-15' - event_date >= 3 THEN 'warm' ELSE 'default' END AS volume,
       COUNT(*) AS row_count
FROM query_log GROUP BY 1
"""

BACKUP_PARTITION_SQL = """
SELECT DATE '2026-10-07' AS partition, COUNT(*) AS row_count, TRUE AS verified
FROM query_log WHERE event_date = DATE '2026-10-07'
"""
