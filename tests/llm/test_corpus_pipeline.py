"""The stages of the training corpus together.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from olapkit.llm import byte_pairs

WORDS = "the house with three windows was there which thing and river stone garden letter morning".split()


@pytest.fixture
def stored(spark, tmp_path):
    """Writes the tables of a small corpus and returns their folder."""
    def write(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        item = spark.createDataFrame([(1, " ".join(f"b{k}" for k in range(12)))], "item_id long, text string")
        item.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)
    return write


def texts_of(result):
    tokens = byte_pairs.load_vocabulary(byte_pairs.default_ranks()).tokens
    rows = result.collect()
    assert all(r["exact"] and r["n_tokens"] * 4 == len(r["token_ids"]) for r in rows)
    return sorted((r["doc_id"], b"".join(tokens[i] for i in np.frombuffer(r["token_ids"], "<u4")).decode())
                  for r in rows)


def test_one_document_of_exact_and_near_copies_is_left(spark, stored):
    rng = random.Random(8)

    def lines(n):
        return [" ".join([*rng.choices(WORDS, k=9), f"n{rng.randrange(10**6)}"]) for _ in range(n)]

    groups = []
    for size in (1, 2, 3, 12, 12, 12):
        text = lines(size)
        near = [line.split() for line in text]
        if size > 3:
            near[size // 2][4] = "otherwise"
        groups.append(["\n".join(text), "\n".join(text), "\n".join(map(" ".join, near))])
    rows = [(100 * copy + k, group[copy], "en") for k, group in enumerate(groups) for copy in range(3)]
    # Made up of passages of two other documents: nothing of it is new.
    first, second = groups[3][0].split("\n"), groups[4][0].split("\n")
    rows.append((900, "\n".join(first[:4] + second[:4]), "en"))
    own = "\n".join(lines(9))
    rows.append((901, "\n".join([*first[7:11], own, *second[7:11]]), "en"))
    benchmark = "before " + " ".join(f"b{k}" for k in range(12)) + " " + " ".join(lines(4))
    rows += [(902, benchmark, "en"), (903, None, "en"), (904, "12 34", None), (905, "stored twice " * 3, "en")]
    rows += rows[-1:]
    left = texts_of(corpus_pipeline.run(spark, stored(rows)))
    clean = benchmark.replace(" ".join(f"b{k}" for k in range(12)), "")
    assert left == [*((k, group[0]) for k, group in enumerate(groups)), (901, own + "\n"),
                    (902, clean), (905, "stored twice " * 3)]


def test_documents_stay_where_none_has_a_language(spark, stored):
    rows = [(1, "The first text has no label.", None), (2, "Nor has the second one.", None), (3, "...", None)]
    assert texts_of(corpus_pipeline.run(spark, stored(rows))) == [(i, t) for i, t, _ in rows[:2]]
