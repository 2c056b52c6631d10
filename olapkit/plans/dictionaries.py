"""Customer-name dictionaries probed by orders: inner join, lookup with a
declared default, and enrichment of an order stream with a dictionary that
reloads itself when stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from olapkit.operators.lookup import (RefreshingDictionary, build_dictionary, dict_get,
                                      dict_join)
from olapkit.storage import ensure_folder, write_batch
from olapkit.sources.schemas import LONG, STRING, _schema

NAME_DEFAULT = "qqq"
ENRICHED = _schema(("o_orderkey", LONG), ("o_custkey", LONG), ("c_name", STRING),
                   ("batch_id", LONG))


def customer_names(source: DataFrame, order: str | None = None) -> DataFrame:
    """Dictionary ``c_custkey -> c_name``, unique per key."""
    return build_dictionary(source, "c_custkey", ["c_name"], order)


def dictionary_join(orders: DataFrame, source: DataFrame) -> DataFrame:
    return dict_join(orders.select("o_orderkey", "o_custkey"), customer_names(source),
                     "o_custkey", "c_custkey").select("o_orderkey", "o_custkey", "c_name")


def dictionary_lookup(orders: DataFrame, source: DataFrame) -> DataFrame:
    return dict_get(orders.select("o_orderkey", "o_custkey"), customer_names(source),
                    "o_custkey", "c_custkey", {"c_name": NAME_DEFAULT})


def enrich_order_stream(spark: SparkSession, orders_stream: DataFrame, load_source,
                        root: str, min_seconds: float = 1.0, max_seconds: float = 10.0
                        ) -> DataFrame:
    """Enriches each micro-batch of orders with the dictionary's current
    version, reloading it from ``load_source()`` when older than its random
    lifetime; returns the enriched table once the stream is drained."""
    dictionary = RefreshingDictionary(lambda: customer_names(load_source()),
                                      min_seconds, max_seconds)
    ensure_folder(spark, f"{root}/enriched", ENRICHED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        enriched = dict_get(batch.select("o_orderkey", "o_custkey"), dictionary.get(),
                            "o_custkey", "c_custkey", {"c_name": NAME_DEFAULT})
        write_batch(enriched, f"{root}/enriched", batch_id)

    (orders_stream.writeStream.foreachBatch(apply)
     .option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(ENRICHED).parquet(f"{root}/enriched").drop("batch_id")
