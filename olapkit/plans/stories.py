"""Forum story items: keep-latest versions, top stories, reply threads,
file mirroring and compaction.

``story_items`` holds versions of items; an item's newest version has the
greatest ``update_time``.  The table is read as a replacing table keyed by
``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from olapkit.operators.graph import walk_to_root
from olapkit.operators.merge import replacing_final
from olapkit.session import use_utc
from olapkit.sources import schemas
from olapkit.sources.tables import read_table

ITEM_COLUMNS = [f.name for f in schemas.STORY_ITEM_COLUMNS.fields]


def latest_story_versions(story_items: DataFrame) -> DataFrame:
    """The newest version of every item (NULL ids dropped), all columns but
    the source file name."""
    return replacing_final(story_items, "id", "update_time", columns=ITEM_COLUMNS)


def run_latest_story_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_story_versions(read_table(spark, data_dir, "story_items"))


def story_top_by_score(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring live stories per UTC day of creation, ties by id.
    The rank filter runs as a partial top-k before the shuffle."""
    live = latest.where((F.col("type") == 1) & (F.coalesce("deleted", F.lit(0)) == 0)
                        & (F.coalesce("dead", F.lit(0)) == 0) & F.col("score").isNotNull())
    dated = live.withColumn("day", F.to_date(F.timestamp_seconds("time")))
    w = Window.partitionBy("day").orderBy(F.desc("score"), F.asc("id"))
    return (dated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "id", "score", "title"))


def run_story_top_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return story_top_by_score(latest_story_versions(read_table(spark, data_dir, "story_items")))


def story_thread_roots(latest: DataFrame) -> DataFrame:
    """For every item, the item at the top of its reply chain and the number
    of parent links to it; NULL when the chain reaches a missing item."""
    rooted = walk_to_root(latest.select("id", "parent"), "id", "parent")
    return rooted.select("id", F.col("root").alias("root_id"), "depth")


def run_story_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return story_thread_roots(latest_story_versions(read_table(spark, data_dir, "story_items")))


def mirror_story_files(spark: SparkSession, landing: str, root: str,
                       glob: str = "*.parquet") -> DataFrame:
    """Ingests each story-item file landed below ``landing`` once, in any
    order, into a destination sorted by update_time; logs rows per file.
    Returns the destination table."""
    from olapkit.streaming.file_mirror import FileMirror
    mirror = FileMirror(spark, root, schemas.STORY_ITEM_COLUMNS, sort_cols=["update_time"])
    mirror.start(mirror.source(landing, glob)).awaitTermination()
    return mirror.table()


COMPACTED_COLUMNS = ["update_time", "id", "type", "by", "score", "kids", "deleted",
                     "descendants"]


def compact_story_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Compacts the story table at ``table_root`` (a versioned table) with
    the keep-latest policy on id by update_time, then reads it back."""
    from olapkit.plans.layout import compact_replacing
    from olapkit.storage import VersionedTable
    table = VersionedTable(spark, table_root)
    compacted = compact_replacing(table, schemas.STORY_ITEM_COLUMNS, "id", "update_time")
    return compacted.select(*COMPACTED_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LATEST_STORY_VERSIONS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in ITEM_COLUMNS)} FROM story_items WHERE id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY update_time DESC) = 1
"""

STORY_TOP_BY_SCORE_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, id, score, title FROM (
  SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day, id, score, title,
         ROW_NUMBER() OVER (PARTITION BY CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY score DESC, id) AS rank
  FROM ({LATEST_STORY_VERSIONS_SQL})
  WHERE type = 1 AND COALESCE(deleted, 0) = 0 AND COALESCE(dead, 0) = 0 AND score IS NOT NULL)
WHERE rank <= 10
"""

STORY_THREAD_ROOTS_SQL = f"""
WITH RECURSIVE items AS (SELECT id, parent FROM ({LATEST_STORY_VERSIONS_SQL})),
walk(id, cur, parent, depth) AS (
  SELECT id, id, parent, 0 FROM items
  UNION ALL
  SELECT w.id, i.id, i.parent, w.depth + 1
  FROM walk w JOIN items i ON i.id = w.parent WHERE w.depth < 100000)
SELECT i.id, r.cur AS root_id, CAST(r.depth AS INTEGER) AS depth
FROM items i LEFT JOIN (SELECT * FROM walk WHERE parent IS NULL) r ON r.id = i.id
"""

MIRROR_STORY_FILES_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in ITEM_COLUMNS)} FROM story_items
"""

COMPACT_TABLE_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in COMPACTED_COLUMNS)} FROM ({LATEST_STORY_VERSIONS_SQL})
"""
