"""Language identification of whole, possibly mixed-language documents.

Each word is scored against every learned language by the character n-grams it holds.  The
word's script narrows the candidates first: a language takes part only in scripts that its own
training text uses.  Viterbi decoding with a penalty for switching then labels runs of words, so
a stray foreign-looking word does not break a run while a quoted paragraph gets its own span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from olapkit.llm.common import map_text, slices
from olapkit.llm.sequences import viterbi

WORD = re.compile(r"[^\W\d_]+")
#: First code points of blocks and the script each one begins; 0 stands for shared characters.
SCRIPT_STARTS = np.array([
    0x0, 0x41, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80,
    0xC00, 0xC80, 0xD00, 0xD80, 0xE00, 0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x1380,
    0x1780, 0x1800, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x30A0, 0x3100, 0xAC00, 0xD7B0, 0x20000])
SCRIPTS = np.array([
    0, 1, 2, 3, 4, 5, 6, 0, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 0,
    24, 25, 1, 2, 0, 26, 26, 27, 22, 0, 27])
N_SCRIPTS = int(SCRIPTS.max()) + 1
#: n-grams share this many counters; 2**15 keeps a model of 100 languages at 13 MB.
BUCKETS = 1 << 15
#: Log score that a word loses for every change of language next to it.
SWITCH_PENALTY = 12.0
#: Bytes of text labelled at once; scores and paths take some 50 times as much.
SLICE_BYTES = 2 << 20
#: A script belongs to a language that writes at least this share of its words in it.
SCRIPT_SHARE = 0.01
OUT_OF_SCRIPT = -50.0

SPANS = ArrayType(StructType([StructField("lang", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))
FIELDS = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
          StructField("spans", SPANS)]


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities; ``scripts[script, language]`` tells
    whether the language uses the script."""
    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of the bracketed words: (bucket, index of the word), and the script
    of each word's first character."""
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    code = text.astype(np.uint64)
    two = code[:-1] * np.uint64(0x9E3779B1) + code[1:]
    three = two[:-1] * np.uint64(0x85EBCA77) + code[2:]
    grams, owners = [], []
    for size, gram in ((1, code), (2, two), (3, three)):
        inside = word[:len(gram)] == word[size - 1:]
        mixed = (gram[inside] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        grams.append((mixed >> np.uint64(49)).astype(np.int64))
        owners.append(word[:len(gram)][inside])
    first = text[np.cumsum(sizes) - sizes + 1]
    script = SCRIPTS[np.searchsorted(SCRIPT_STARTS, first, "right") - 1]
    return np.concatenate(grams), np.concatenate(owners), script


def train(labelled: DataFrame, per_language: int = 3000, id_column: str = "doc_id",
          text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn the n-gram profile of every value of the language column.

    About ``per_language`` documents of each language are used, chosen by a hash of the id, or
    all where there are fewer.  Rows without language or text teach nothing.  Only sums leave
    the tasks: languages x ``BUCKETS`` counters at most."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    share = {r["lang"]: r["share"] for r in shares.collect()}
    languages = sorted(share)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((N_SCRIPTS, 0), bool))
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    chosen = F.lit(False)
    for lang, part in share.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < part))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = WORD.findall(text.lower())
                if words:
                    buckets, _, script = features(words)
                    total = totals.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, np.int64))
                    total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script, minlength=N_SCRIPTS)
        for lang, total in totals.items():
            at = np.nonzero(total)[0]
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(at), pa.string()), "at": at, "n": total[at]})

    sums = (rows.where(chosen).select("lang", "text").mapInArrow(count, "lang string, at long, n long")
            .groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    table[sums["at"].to_numpy(), [column[x] for x in sums["lang"].to_pylist()]] = sums["n"].to_numpy()
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32),
                         (scripts > 0) & (scripts >= SCRIPT_SHARE * scripts.sum(0)))


def word_scores(words: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Scores of distinct words by language, and the number of letters in each word."""
    buckets, owner, script = features([w.lower() for w in words])
    scores = np.stack([np.bincount(owner, model.weights[:, k][buckets], len(words))
                       for k in range(len(model.languages))], axis=1)
    fits = model.scripts[script]
    scores[~fits & fits.any(1)[:, None]] += OUT_OF_SCRIPT
    letters = np.fromiter((len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words),
                          np.int64, len(words))
    scores[letters == 0] = 0
    return scores, letters


class Numbering(dict):
    """Numbers new keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def label(texts: list[str | None], model: LanguageModel,
          with_spans: bool = True) -> tuple[list, list, list]:
    """Predicted language, its share of the letters, and the spans of each text if wanted."""
    number = Numbering()
    found = [[number[w] for w in WORD.findall(t)] if t else [] for t in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    langs, shares, spans = ["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if not number or not model.languages:
        return langs, shares, spans
    words = np.fromiter((w for doc in found for w in doc), np.int64, int(lengths.sum()))
    scores, letters = word_scores(list(number), model)
    k = len(model.languages)
    labels = viterbi(scores[words], lengths, -SWITCH_PENALTY * (1 - np.eye(k)))
    doc = np.repeat(np.arange(len(texts)), lengths)
    by_language = np.bincount(doc * k + labels, letters[words], len(texts) * k).reshape(-1, k)
    ends = np.cumsum(lengths)
    for i in np.nonzero(by_language.sum(1))[0]:
        winner = int(by_language[i].argmax())
        langs[i] = model.languages[winner]
        shares[i] = float(by_language[i, winner] / by_language[i].sum())
        if not with_spans:
            continue
        own = labels[ends[i] - lengths[i]:ends[i]]
        cuts = np.nonzero(np.diff(own))[0] + 1
        starts = [0]
        if len(cuts):
            at = [m.start() for m in WORD.finditer(texts[i])]
            starts += [at[c] for c in cuts]
        spans[i] = [{"lang": model.languages[own[c]], "start": s, "end": e} for c, s, e in
                    zip([0, *cuts], starts, [*starts[1:], len(texts[i])])]
    return langs, shares, spans


def identify(docs: DataFrame, model: LanguageModel, keep: list[str],
             text_column: str = "text", with_spans: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and, unless left out, ``spans`` to the kept columns of every
    document.

    ``lang_pred`` is the language with most letters, ``score`` its share of the letters (0 to 1),
    and ``spans`` the runs of one language as code point ranges that cover the text.  A text that
    is null or has no letter gets ``und``, 0 and no spans, as does every text if the model has
    learned nothing.  Ties go to the language that sorts first.  Existing columns with the names
    of new ones are replaced."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        langs, shares, spans = label(batch[text_column].to_pylist(), model, with_spans)
        kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        found = [pa.array(langs, pa.string()), pa.array(shares, pa.float64())]
        return [*found, pa.array(spans, kind)] if with_spans else found

    return map_text(docs, run, FIELDS if with_spans else FIELDS[:2], keep, text_column, SLICE_BYTES)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
