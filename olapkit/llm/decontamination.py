"""Removal of benchmark passages from training documents.

The benchmark items are indexed in one suffix automaton over their normalised words.  Document
words stream through it, which gives at every word the longest passage ending there that some
item holds.  Where that reaches the window length, the words of the window are marked.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType)

from olapkit.llm.common import map_text, save, text_bytes

#: ASCII letters and digits and everything beyond ASCII form words; upper-case A-Z is lowered.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                   for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Words of items that one automaton may hold; larger benchmarks take several passes.
ITEM_WORDS = 400_000

SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
FIELDS = [StructField("n_words", LongType()), StructField("n_hit", LongType()),
          StructField("hit_items", ArrayType(StringType())), StructField("hit_spans", SPANS)]


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class Automaton:
    """Suffix automaton of several word sequences, and the items behind its states."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.window, self.number = window, {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in items:
            ids = tuple(self.number.setdefault(w, len(self.number)) for w in words_of(text))
            if ids:
                sequences[ids].add(name)
        for ids in sequences:
            last = 0
            for w in ids:
                last = self.extend(last, w)
        #: Items that hold the window, or that are the whole short item, ending at a state.
        self.owners: dict[tuple[int, int], set[str]] = defaultdict(set)
        self.shorts: set[int] = set()
        for ids, names in sequences.items():
            size = min(window, len(ids))
            if size < window:
                self.shorts.add(size)
            for _, state, length in self.stream(ids):
                if length >= size:
                    self.owners[self.suffix(state, size), size] |= names
        pairs = {a << 32 | b for ids in sequences for a, b in zip(ids, ids[1:])}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.least = min((min(window, len(ids)) for ids in sequences), default=window)

    def extend(self, last: int, word: int) -> int:
        """Add one word behind the state ``last`` and return the state of the longer text."""
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self.split(last, word, known)
        new = self.state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self.split(last, word, known)
        return new

    def split(self, last: int, word: int, known: int) -> int:
        """Give the shorter texts of a state a state of their own."""
        copy = self.state(dict(self.step[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the text that reached ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def stream(self, ids):
        """Position, state and length of the longest known passage ending at each word."""
        state = length = 0
        for i, w in enumerate(ids):
            while state and w not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.step[state]:
                state = self.step[state][w]
                length += 1
            yield i, state, length

    def search(self, docs: list[list[bytes]]) -> tuple[np.ndarray, list[set[str]]]:
        """Which words of the documents, laid end to end, lie in a window; items by document.

        Only runs whose neighbouring words also follow one another in some item can hold a
        window, so the word-by-word walk is left to those runs."""
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        ids = np.fromiter(map(self.number.get, chain.from_iterable(docs), repeat(-1)),
                          np.int64, int(sizes.sum()))
        doc = np.repeat(np.arange(len(docs)), sizes)
        hit, found = np.zeros(len(ids) + 1, np.int64), [set() for _ in docs]
        if not len(self.pairs) and self.least > 1 or not len(ids):
            return hit[:-1] > 0, found
        joined = np.zeros(len(ids) + 1, bool)
        near = np.nonzero((ids[:-1] >= 0) & (ids[1:] >= 0) & (doc[:-1] == doc[1:]))[0]
        if len(self.pairs):
            pair = ids[near] << 32 | ids[near + 1]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[near[self.pairs[at] == pair] + 1] = True
        starts = np.nonzero(~joined)[0]
        runs = np.nonzero(np.diff(starts) >= self.least)[0]
        for start, end in zip(starts[runs].tolist(), starts[runs + 1].tolist()):
            for i, state, length in self.stream(ids[start:end].tolist()):
                for size in (self.window, *self.shorts):
                    if length >= size:
                        names = self.owners.get((self.suffix(state, size), size))
                        if names:
                            found[doc[start]] |= names
                            hit[start + i - size + 1] += 1
                            hit[start + i + 1] -= 1
        return np.cumsum(hit)[:-1] > 0, found


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], window: int = 10,
                  item_id: str = "item_id", item_text: str = "text",
                  text_column: str = "text") -> DataFrame:
    """Mark the words of each document that lie in a window of ``window`` successive item words.

    An item of fewer words counts as one window; an item or document without words, or null,
    matches nothing.  Adds ``n_words``, ``n_hit`` (marked words), ``hit_items`` (distinct ids as
    text, sorted) and ``hit_spans`` (code point ranges of the marked passages).  Equal items are
    reported under each of their ids; an item without an id marks words but is not listed.
    The items are read in blocks of about ``ITEM_WORDS`` words, one pass over the documents each,
    so a worker's index stays bounded whatever the benchmark's size."""
    items = items.select(F.col(item_id).cast("string").alias("name"),
                         F.col(item_text).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (ITEM_WORDS * 6) + 1
    place = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = docs.withColumns({f.name: F.lit(None).cast(f.dataType) for f in FIELDS})
    for block in range(blocks):
        part = items.where(place == block).distinct().toArrow()
        rows = list(zip(part["name"].to_pylist(), part["text"].to_pylist()))
        last = block + 1 == blocks
        found = search_block(found, rows, window, keep if last else [*keep, text_column], text_column)
        if not last:
            found = save(found, f"block-{block}")
    return found


def search_block(docs: DataFrame, rows: list[tuple[str, bytes]], window: int, keep: list[str],
                 text_column: str) -> DataFrame:
    """One pass over the documents; what earlier passes found stays."""
    shared = docs.sparkSession.sparkContext.broadcast(rows)
    index: list[Automaton] = []
    earlier = [f"_earlier_{f.name}" for f in FIELDS[2:]]
    docs = docs.withColumns(dict(zip(earlier, (F.col(f.name) for f in FIELDS[2:]))))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if not index:
            index.append(Automaton(shared.value, window))
        texts = text_bytes(batch, text_column)
        docs = [words_of(t) for t in texts]
        hit, names = index[0].search(docs)
        ends = np.cumsum([len(d) for d in docs])
        before = [batch[c].to_pylist() for c in earlier]
        counts, spans = [], []
        for i, words in enumerate(docs):
            own = hit[ends[i] - len(words):ends[i]]
            names[i] = sorted((names[i] - {None}) | set(before[0][i] or ()))
            if own.any() or before[1][i]:
                own, found = mark(texts[i].decode("utf-8", "replace"), own, before[1][i] or ())
            else:
                found = []
            counts.append(int(own.sum()))
            spans.append(found)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array([len(d) for d in docs], pa.int64()), pa.array(counts, pa.int64()),
                pa.array(names, pa.list_(pa.string())), pa.array(spans, kind)]

    carried = dict.fromkeys([*keep, *earlier])
    return map_text(docs, run, FIELDS, list(carried), text_column).drop(*earlier)


def mark(text: str, hit: np.ndarray, earlier: list[dict]) -> tuple[np.ndarray, list[dict]]:
    """Join newly hit words with earlier spans: the hit words, and their runs as spans."""
    at = [m.span() for m in WORD.finditer(text)]
    starts = np.array([a for a, _ in at])
    hit = hit.copy()
    for span in earlier:
        hit[np.searchsorted(starts, span["start"]):np.searchsorted(starts, span["end"])] = True
    edges = np.nonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))[0]
    return hit, [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def without_spans(text: str, spans: str) -> Column:
    """The text column without the code point ranges of the spans column (in order, apart)."""
    return F.expr(f"""
        CASE WHEN coalesce(size({spans}), 0) < 1 THEN {text}
        ELSE array_join(transform(sequence(0, size({spans})), i -> substring({text},
            int(if(i = 0, 0, {spans}[i - 1].end)) + 1,
            int(if(i = size({spans}), length({text}), {spans}[i].start)
                - if(i = 0, 0, {spans}[i - 1].end)))), '') END""")


def remove_passages(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5,
                    **options) -> DataFrame:
    """Cut benchmark passages out of the documents' ``text``.

    A document with more than ``max_coverage`` of its words in such passages is dropped whole;
    one without any passes unchanged.  ``n_chars`` follows the new text where the column exists."""
    found = find_passages(docs, items, docs.columns, **options)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    kept = kept.withColumn("text", without_spans("text", "hit_spans"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.size("hit_spans") > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return kept.select(docs.columns)
