"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps, with the
columns they came with; the last returns token ids.  Between stages the documents are written to
the shared checkpoint folder, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.llm import byte_pairs, decontamination, language, line_dedup, near_duplicates
from olapkit.llm.common import few_ids, save
from olapkit.llm.queries import read

#: A document with a larger share of its text in passages of earlier documents is a copy.
COPY_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language at all (no text, or no letter in it) and fill in the
    language where it is missing.  Where no document has a language to learn from, those with
    letters stay as they are."""
    found = language.identify(docs, language.train(docs), docs.columns, with_spans=False)
    known = F.nullif("lang_pred", F.lit("und"))
    return (found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", known)).select(docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document holds.  A document that loses more
    than ``COPY_SHARE`` of its text is an exact or near copy, or put together from others, and
    goes: its scraps would no longer resemble the original."""
    left = line_dedup.remove_repeats(docs)
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    few = (cut == 0) | (cut <= COPY_SHARE * (cut + F.length("text")))
    return left.where(few | F.col("text").isNull()).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of
    each id that is stored more than once."""
    later = near_duplicates.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(few_ids(save(later, "later")), "doc_id", "left_anti").select(docs.columns)
    twice = save(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "twice")
    if twice.isEmpty():
        return kept
    twice = few_ids(twice)
    return kept.join(twice, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that mainly consist of them."""
    return decontamination.remove_passages(docs, read(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text byte by byte.

    The ids are written before they are decoded, so that an executor runs one set of Python
    workers at a time."""
    vocabulary = byte_pairs.load_vocabulary(byte_pairs.default_ranks())
    encoded = save(byte_pairs.encode(docs, vocabulary, ["doc_id", "text"]), "encoded")
    decoded = byte_pairs.decode(encoded, vocabulary, encoded.columns)
    return decoded.select(
        "doc_id", "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
