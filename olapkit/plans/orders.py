"""Orders: mirroring a relational table from its change feed, collapsing
state rows, inserts with defaults and dictionary enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from olapkit.operators.merge import cdc_apply, collapsing_final
from olapkit.sources import schemas
from olapkit.sources.tables import read_table
from olapkit.tables import TableSpec, insert_rows, type_default

STATE = [f.name for f in schemas.ORDER_STATE.fields]
ORDERS_MIRROR = TableSpec("orders_mirror", schemas.ORDER_STATE, sort_key=("order_id",))


def mirror_orders(order_changes: DataFrame) -> DataFrame:
    """Latest state per order from snapshot rows and changes ordered by
    ``lsn``; deleted orders are absent, an insert after a delete brings the
    order back, and redelivered changes apply once."""
    return cdc_apply(order_changes, "order_id", "lsn", op="op", delete_ops=("d",),
                     columns=STATE)


def run_replicate_orders_cdc_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirror_orders(read_table(spark, data_dir, "order_changes"))


def order_mirror_totals(mirror: DataFrame) -> DataFrame:
    """Number and value of mirrored orders per cancellation flag."""
    return (mirror.groupBy("cancelled_ind")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total_usd").cast("decimal(15,2)").alias("total_usd")))


def run_order_mirror_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_mirror_totals(mirror_orders(read_table(spark, data_dir, "order_changes")))


def collapsing_rows(order_changes: DataFrame) -> DataFrame:
    """Change feed rewritten as sign rows: ``r``/``c`` give a ``+1`` row of
    the new state; ``u`` gives a ``-1`` row repeating the previous state and a
    ``+1`` row of the new one; ``d`` gives a ``-1`` row with only the key (other
    columns at defaults).  ``seq`` orders the rows.

    The previous state comes from ``lag`` over each order's changes; an
    order's history is one window partition, bounded by its own changes.
    """
    changes = order_changes.dropDuplicates(["lsn"])
    w = Window.partitionBy("order_id").orderBy("lsn")
    prev = F.lag(F.struct(*[F.col(c) for c in STATE])).over(w)
    with_prev = changes.withColumn("_prev", prev)
    new_state = F.struct(*[F.col(c) for c in STATE])
    key_only = F.struct(F.col("order_id"), *[type_default(f.dataType).alias(f.name)
                                             for f in schemas.ORDER_STATE.fields[1:]])
    rows = F.when(F.col("op").isin("r", "c"),
                  F.array(F.struct(F.lit(1).alias("sign"), F.lit(1).alias("pos"),
                                   new_state.alias("s")))) \
        .when(F.col("op") == "u",
              F.array(F.struct(F.lit(-1).alias("sign"), F.lit(0).alias("pos"),
                               F.coalesce(F.col("_prev"), key_only).alias("s")),
                      F.struct(F.lit(1).alias("sign"), F.lit(1).alias("pos"),
                               new_state.alias("s")))) \
        .when(F.col("op") == "d",
              F.array(F.struct(F.lit(-1).alias("sign"), F.lit(0).alias("pos"),
                               key_only.alias("s"))))
    exploded = with_prev.select("lsn", F.explode(rows).alias("r"))
    return exploded.select("r.s.*", F.col("r.sign").cast("byte").alias("sign"),
                           (F.col("lsn") * 2 + F.col("r.pos")).alias("seq"))


def collapse_order_states(order_changes: DataFrame) -> DataFrame:
    """Each order's current state from a collapsing table of sign rows."""
    return collapsing_final(collapsing_rows(order_changes), "order_id", "sign", "seq",
                            STATE[1:]).select(*STATE)


def run_collapse_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_order_states(read_table(spark, data_dir, "order_changes"))


def order_history(order_changes: DataFrame) -> DataFrame:
    """Every state an order had, with the time from which and until which it held.

    The newest state has no end; a deletion ends a state and begins none.  Redelivered changes
    count once."""
    changes = order_changes.dropDuplicates(["lsn"])
    following = F.lead("commit_time").over(Window.partitionBy("order_id").orderBy("lsn"))
    return (changes.withColumn("valid_to", following).where(F.col("op") != "d")
            .select("order_id", "lsn", "order_total_usd", "item", "cancelled_ind",
                    F.col("commit_time").alias("valid_from"), "valid_to"))


def run_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history(read_table(spark, data_dir, "order_changes"))


def insert_with_defaults(spark: SparkSession, order_changes: DataFrame, path: str) -> DataFrame:
    """Appends the delete events naming only ``order_id`` to an orders table
    whose other columns take their type defaults; returns the table."""
    deletes = order_changes.where(F.col("op") == "d").select("order_id")
    insert_rows(deletes, ORDERS_MIRROR, path)
    return spark.read.schema(ORDERS_MIRROR.schema).parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ORDERS_MIRROR_SQL = """
SELECT order_id, order_total_usd, item, cancelled_ind, update_ts AT TIME ZONE 'UTC' AS update_ts
FROM (SELECT * FROM order_changes
      QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1)
WHERE op <> 'd'
"""

ORDER_MIRROR_TOTALS_SQL = f"""
SELECT cancelled_ind, COUNT(*) AS orders, CAST(SUM(order_total_usd) AS DECIMAL(15,2)) AS total_usd
FROM ({ORDERS_MIRROR_SQL}) GROUP BY 1
"""

INSERT_WITH_DEFAULTS_SQL = """
SELECT order_id, CAST(0 AS DECIMAL(5,2)) AS order_total_usd, '' AS item, FALSE AS cancelled_ind,
       TIMESTAMP '1970-01-01 00:00:00' AS update_ts
FROM order_changes WHERE op = 'd'
"""

ORDER_HISTORY_SQL = """
SELECT order_id, lsn, order_total_usd, item, cancelled_ind, valid_from, valid_to
FROM (SELECT *, commit_time AT TIME ZONE 'UTC' AS valid_from,
             LEAD(commit_time AT TIME ZONE 'UTC') OVER (PARTITION BY order_id ORDER BY lsn) AS valid_to
      FROM (SELECT * FROM order_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY lsn) = 1))
WHERE op <> 'd'
"""
