"""Each operator applied to its whole table: functions of (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.llm import byte_pairs, compressed_texts, decontamination, language, line_dedup
from olapkit.llm import near_duplicates, neighbours, packing, personal_data, source_terms, word_classes
from olapkit.llm.common import save
from olapkit.session import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", language.held_out("doc_id", 4, 2))
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs, model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "spans")


def encode_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    vocabulary = byte_pairs.load_vocabulary(ranks or byte_pairs.default_ranks())
    encoded = byte_pairs.encode(read(spark, data_dir, "documents"), vocabulary, ["doc_id"])
    decoded = byte_pairs.decode(encoded, vocabulary, ["doc_id", "token_ids"])
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten successive words of a benchmark item."""
    found = decontamination.find_passages(read(spark, data_dir, "documents"),
                                          read(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hit_spans")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of several lines that an earlier one holds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeats(docs)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the class model of those outside the fold."""
    docs = read(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", language.held_out("doc_id", 5, 1))
    model = word_classes.train(docs.where(~F.col("held_out")))
    return word_classes.score(docs, model, ["doc_id", "held_out"])


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed."""
    field = personal_data.train(personal_data.labelled_examples(spark))
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"), field, ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans, kinds = F.col("personal"), personal_data.KINDS
    counts = [F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts,
                        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of at most 1,024 tokens."""
    docs = read(spark, data_dir, "documents")
    pieces = packing.cut_tokens(docs, packing.load_tokenizer(tokenizer or packing.default_tokenizer()), ["doc_id"])
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(pieces, order=["doc_id", "piece", "ids_crc32"])


def move_text_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document with its middle moved to its end."""
    stored = save(compressed_texts.store_frames(read(spark, data_dir, "documents"), ["doc_id"]), "frames")
    moved = compressed_texts.move_middles(stored, ["doc_id", "n"])
    return compressed_texts.add_digests(moved, ["doc_id", "n", "form", "prefix_chars", "middle_chars"])


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from its language's other sources, and by which terms."""
    return source_terms.divergences(read(spark, data_dir, "documents"))
