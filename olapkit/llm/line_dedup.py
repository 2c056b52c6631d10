"""Removal of passages of several lines that repeat across documents.

Every place in a text has a window: the fewest lines that make a passage there.  Any longer passage
is a chain of windows that overlap, so one that repeats is found whole, from its first line to its
last, whatever surrounds it.  Windows found in more than one document are compared byte by byte and
removed everywhere but from the document with the smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from olapkit.llm.common import map_text, save, slices

#: Lines end at line breaks; text without any is folded at the ends of sentences.
LINE = re.compile(r"(?<=\n)|(?<=[.!?] )")
ROLL = np.uint64(0x9E3779B97F4A7C15)
#: Differing windows of equal hash that are accepted; 64-bit hashes make even one unlikely.
MAX_COLLISIONS = 10_000
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def windows(docs: list[list[str]], min_words: int) -> tuple[np.ndarray, ...]:
    """The shortest runs of at least two lines and ``min_words`` words, for lists of lines:
    document, first line, end line and hash of each.

    There is one from every line onwards and one from every line backwards, as far as the document
    reaches.  Together those inside a passage cover all its lines: where the words behind a line
    are too few for a window, those before it are not, or a window of its neighbours spans it.
    Blank lines do not count."""
    stripped = [[line.strip() for line in doc] for doc in docs]
    place = np.fromiter((i for doc in stripped for i, line in enumerate(doc) if line), np.int64)
    sizes = np.fromiter((sum(map(bool, doc)) for doc in stripped), np.int64, len(docs))
    lines = [line for doc in stripped for line in doc if line]
    line = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    words = np.cumsum([0, *(x.count(" ") + 1 for x in lines)])
    doc, number = np.repeat(np.arange(len(docs)), sizes), np.arange(len(lines))
    first = np.cumsum(sizes) - sizes
    ahead = np.maximum(np.searchsorted(words, words[:-1] + min_words), number + 2)
    back = np.minimum(np.searchsorted(words, words[1:] - min_words, "right") - 1, number - 1)
    onwards = ahead <= (first + sizes)[doc]
    backwards = back >= first[doc]
    backwards[backwards] = ahead[back[backwards]] != number[backwards] + 1
    start = np.concatenate([number[onwards], back[backwards]])
    end = np.concatenate([ahead[onwards], number[backwards] + 1])
    key, more = np.zeros(len(start), np.uint64), np.arange(len(start))
    step = 0
    while len(more):
        key[more] = (key[more] ^ key[more] >> np.uint64(32)) * ROLL + line[start[more] + step]
        step += 1
        more = more[start[more] + step < end[more]]
    return doc[start], place[start], place[end - 1] + 1, key


def split_lines(texts: list[str | None]) -> list[list[str]]:
    return [LINE.split(t) if t else [] for t in texts]


def list_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The distinct windows of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, _, _, key = windows(split_lines(batch["text"].to_pylist()), min_words)
            order = np.lexsort((key, doc))
            doc, key = doc[order], key[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(doc[new])),
                                              pa.array(key[new].view(np.int64))], names=["id", "window"])

    kind = StructType([docs.schema["id"], StructField("window", LongType())])
    return docs.mapInArrow(run, kind)


def pieces(docs: DataFrame, min_words: int) -> DataFrame:
    """The text of every window that repeats, once for each slice of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines, known = split_lines(batch["text"].to_pylist()), batch["_repeated"].to_pylist()
            found = {(k, "\n".join(filter(None, map(str.strip, lines[d][a:b]))))
                     for d, a, b, k in repeated(lines, known, min_words)}
            yield pa.RecordBatch.from_pydict({"window": pa.array([k for k, _ in found], pa.int64()),
                                              "piece": pa.array([p for _, p in found], pa.string())})

    return docs.select("text", "_repeated").where("_repeated is not null").mapInArrow(
        run, "window long, piece string")


def repeated(lines: list[list[str]], known: list[list[int] | None],
             min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Document, first line, end line and hash of the windows listed as repeated."""
    known = [set(k or ()) for k in known]
    doc, start, end, key = windows(lines, min_words)
    key = key.view(np.int64)
    at = np.nonzero(np.isin(key, np.fromiter(chain.from_iterable(known), np.int64)))[0]
    for d, a, b, k in zip(*(x[at].tolist() for x in (doc, start, end, key))):
        if k in known[d]:
            yield d, a, b, k


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", min_words: int = 10) -> DataFrame:
    """Cut repeated passages out of ``text`` and list them in ``removed`` (code point ranges of the
    original text).

    A passage has at least two lines and ``min_words`` words.  It stays in the document with the
    smallest id, in all the places it has there, and goes from all others; a repeat within one
    document alone stays.  Every removed line can thus still be read in some document of a
    smaller id.  All rows are returned: a copy of an earlier document keeps blank lines at most.  Null
    and empty texts and rows without id pass unchanged.  ``n_chars`` follows the text where the
    column exists."""
    rows = docs.select(F.col(id_column).alias("id"), "text").where("id is not null and text is not null")
    found = save(list_windows(rows, min_words), "windows")
    common = (found.groupBy("window").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
              .where("keeper <> last").drop("last"))
    listed = (found.join(common, "window").groupBy("id")
              .agg(F.collect_list(F.when(F.col("id") != F.col("keeper"), F.col("window"))).alias("_leaves"),
                   F.collect_list("window").alias("_repeated"))
              .withColumnRenamed("id", "_owner"))
    joined = save(docs.join(listed, docs[id_column] == listed["_owner"], "left").drop("_owner"),
                  "documents")
    differing = (pieces(joined, min_words).distinct().groupBy("window").count().where("count > 1")
                 .select("window").limit(MAX_COLLISIONS + 1).toArrow()["window"].to_pylist())
    if len(differing) > MAX_COLLISIONS:
        raise ValueError("too many different windows have equal hashes")
    differing = set(differing)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch["text"].to_pylist()
        leaves = batch["_leaves"].to_pylist()
        busy = [i for i, known in enumerate(leaves) if known]
        lines = split_lines([texts[i] for i in busy])
        gone = [np.zeros(len(x), bool) for x in lines]
        for d, a, b, k in repeated(lines, [leaves[i] for i in busy], min_words):
            if k not in differing:
                gone[d][a:b] = True
        spans = [[] for _ in texts]
        for i, own, out in zip(busy, lines, gone):
            ends = np.cumsum([len(x) for x in own])
            edges = np.nonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8)))[0]
            texts[i] = "".join(x for x, left in zip(own, out) if not left)
            spans[i] = [{"start": int(ends[a] - len(own[a])), "end": int(ends[b - 1])}
                        for a, b in zip(edges[::2], edges[1::2])]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(texts, pa.string()), pa.array(spans, kind)]

    fields = [StructField("text", StringType()), StructField("removed", SPANS)]
    carried = [c for c in docs.columns if c not in ("text", "removed")]
    cleaned = map_text(joined, run, fields, [*carried, "_leaves"]).drop("_leaves")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long"))
                                     .otherwise(F.col("n_chars")))
    return cleaned.select(*(c for c in docs.columns if c != "removed"), "removed")
