"""Connected components of large graphs, by shrinking every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from olapkit.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node it is connected with, for every node
    that has a link to another one.  ``links`` has columns ``a`` and ``b``, in any direction.

    Each round first joins every node's larger neighbours to the smallest node around it, then
    its smaller ones.  Components stay as they are while their diameter shrinks, so the rounds
    grow with its logarithm.  A node's links meet in joins and minima only: a hub's rows can be
    split over tasks."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = connect(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.distinct()
        small = connect(edges)
        edges = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def connect(edges: DataFrame) -> DataFrame:
    """Edges with ``least``, the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
