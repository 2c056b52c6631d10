"""Executors need the libraries that the operators use, not this package."""

from __future__ import annotations

import os
import subprocess
import sys

import olapkit

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", sys.argv[2])
         .config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate())

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("olapkit") is not None]})

assert not spark.range(1).mapInArrow(importable, "found boolean").first()["found"]
from olapkit.llm import byte_pairs, compressed_texts, neighbours, packing, source_terms, word_classes
docs = spark.createDataFrame([(i, f"the house number {i} is old", "en", "a") for i in range(40)],
                             "doc_id long, text string, lang string, source string")
vocabulary = byte_pairs.load_vocabulary(byte_pairs.default_ranks())
encoded = byte_pairs.encode(docs, vocabulary, ["doc_id"])
assert byte_pairs.decode(encoded, vocabulary, ["doc_id"]).count() == 40
assert word_classes.score(docs, word_classes.train(docs), ["doc_id"]).count() == 40
vectors = spark.createDataFrame([(i, [float(i % 7), 1.0, i / 9]) for i in range(60)], "vec_id long, embedding array<double>")
assert neighbours.nearest(vectors, k=3).count() == 9
pieces = packing.cut_tokens(docs, packing.load_tokenizer(packing.default_tokenizer()), ["doc_id"])
assert packing.pack(pieces, ["doc_id"]).count() == 40
moved = compressed_texts.move_middles(compressed_texts.store_frames(docs, ["doc_id"]), ["doc_id"])
assert compressed_texts.add_digests(moved, ["doc_id"]).count() == 40
source_terms.divergences(docs).count()
print("done")
"""


def test_operators_run_where_workers_lack_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(olapkit.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, str(tmp_path)], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=300)
    assert "done" in run.stdout, run.stderr[-3000:]
