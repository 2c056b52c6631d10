"""Document scores from a class-based bigram language model.

Words are assigned to classes by the exchange algorithm: each word in turn moves to the class in
which the classes predict their neighbours best.  The probability of a word is that of its class
after the previous word's class, times that of the word within its class.

The most frequent words are clustered one by one, the others at first together with those of the same
ending.  Then every word of the corpus moves to the class that the words before it predict best;
this takes a few sums a word, so it is done for the whole vocabulary where Spark holds it.  As the
word before, a word that is not among the frequent ones counts by its ending: what a worker needs in
memory has a fixed size.  Words never seen have the class of their ending.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from olapkit.llm.common import save, slices, text_bytes

#: Stands for the end of a text; no word holds white space.
END = b"\n"
#: Units that are clustered: frequent words, then endings, then one for all other words.
WORD_UNITS, ENDING_UNITS, ENDING_BYTES = 1536, 511, 3
UNITS = WORD_UNITS + ENDING_UNITS + 1
CLASSES, SWEEPS = 32, 12
#: Words whose counts workers hold in memory (of at most so many bytes each); the counts of the
#: others are joined.
HEAD_WORDS, HEAD_BYTES = 1 << 17, 64
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
UNIT_BLOCK = 64
#: Occurrences that a word's ending counts for when its class is chosen, against its own.
ENDING_WEIGHT = 4.0


@dataclass
class ClassModel:
    """Word counts and classes.  ``words`` is the whole table (word, n, class); ``head`` numbers its
    frequent part, with ``counts``, ``units`` and ``classes`` by number.  ``unit_class`` is the class that
    a unit has as the word before.  ``inside`` is the log10 probability of a word in its class, less
    that of its count; ``step`` that of a class after another."""
    words: DataFrame
    head: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    inside: np.ndarray
    unit_class: np.ndarray
    step: np.ndarray
    tokens: int
    distinct: int


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word, with one end for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in text_bytes(batch):
                counts.update(text.lower().split() if text else ())
            counts[END] += batch.num_rows
            if len(counts) > COUNTED:
                yield table(counts)
                counts.clear()
        if counts:
            yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(words: DataFrame, most: int) -> DataFrame:
    """The words from some count on, at most ``most`` of them."""
    level = F.floor(F.log2("n") * 64)
    levels = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, math.inf
    for row in levels:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return words.where(level >= F.lit(float(least)))


def train(docs: DataFrame) -> ClassModel:
    """Learn from the column ``text``; null counts as an empty text."""
    words = save(count_words(docs), "words")
    tokens, distinct = words.agg(F.sum("n"), F.count("*")).first()
    tokens = tokens or 0
    head = frequent(words.where(F.length("word") <= HEAD_BYTES), HEAD_WORDS).toArrow()
    head = sorted(zip(head["n"].to_pylist(), head["word"].to_pylist()), key=lambda r: (-r[0], r[1]))
    alone = head[:WORD_UNITS]
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1), {ENDING_BYTES})")
    sums = (words.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
            .orderBy(F.desc("n"), "ending").limit(4 * ENDING_UNITS).toArrow())
    size = {e: [n, v] for e, n, v in zip(*(sums[c].to_pylist() for c in ("ending", "n", "v")))}
    for n, word in alone:
        if (own := size.get(word[-ENDING_BYTES:])):
            own[0], own[1] = own[0] - n, own[1] - 1
    chosen = sorted(size, key=lambda e: (-size[e][0], e))[:ENDING_UNITS]
    endings = {e: WORD_UNITS + k for k, e in enumerate(chosen)}
    units = np.array([k if k < WORD_UNITS else endings.get(w[-ENDING_BYTES:], UNITS - 1)
                      for k, (_, w) in enumerate(head)], np.int64)
    model = ClassModel(words, {w: k for k, (_, w) in enumerate(head)}, np.array([n for n, _ in head], float),
                       units, np.zeros(len(head), np.int64), endings, np.zeros(0), np.zeros(UNITS, np.int64),
                       np.zeros((0, 0)), tokens, distinct)
    pairs = count_pairs(docs, model)
    model.unit_class = exchange(pairs, CLASSES, SWEEPS)
    member = np.eye(CLASSES)[model.unit_class]
    model.words = save(choose_classes(docs, model, member.T @ pairs), "classes")
    return with_estimates(model)


def with_estimates(model: ClassModel) -> ClassModel:
    """Fill in the classes of the head and all probabilities from the table of words."""
    sums = (model.words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v"), *(
        F.sum(F.col("before")[p]).alias(f"p{p}") for p in range(CLASSES))).toArrow())
    at = sums["class"].to_numpy()
    held, kinds, between = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros((CLASSES, CLASSES))
    held[at], kinds[at] = sums["n"].to_numpy(), sums["v"].to_numpy()
    for p in range(CLASSES):
        between[p, at] = sums[f"p{p}"].to_numpy()
    model.step = np.log10((between + 0.5) / (between.sum(1, keepdims=True) + 0.5 * CLASSES))
    model.inside = -np.log10(held + 0.5 * (kinds + 1))
    # The least count of the head leaves out most of the table before the words are compared.
    least = float(model.counts.min()) if len(model.counts) else math.inf
    head = model.words.where((F.col("n") >= least) & (F.length("word") <= HEAD_BYTES)).select("word", "class").toArrow()
    for word, own in zip(head["word"].to_pylist(), head["class"].to_pylist()):
        if word in model.head:
            model.classes[model.head[word]] = own
    return model


def choose_classes(docs: DataFrame, model: ClassModel, follows: np.ndarray) -> DataFrame:
    """Every word with its count ``n``, the classes ``before`` it (how often each) and its ``class``.

    ``follows[p, u]`` is how often unit u follows class p.  A word that was clustered alone keeps its
    class.  Any other gets the one under which the classes before it are likeliest; those before
    all words of its ending count for a few occurrences, which decides for rare words."""
    shared = docs.sparkSession.sparkContext.broadcast(for_workers(model))
    member = np.eye(CLASSES)[model.unit_class]
    between = follows @ member
    likely = np.log((between + 0.5) / (between.sum(1, keepdims=True) + 0.5 * CLASSES)) - np.log(between.sum(0) + 1)
    usual = (follows / np.maximum(follows.sum(0), 1)).T * ENDING_WEIGHT

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SimpleNamespace(**shared.value)
        words, table = list(model.head), np.zeros(len(model.head) * CLASSES, np.int64)
        end = int(model.unit_class[model.units[model.head[END]]]) if END in model.head else 0
        rare: Counter[tuple[bytes, int]] = Counter()
        for batch in slices(batches):
            docs, sizes = read_words(batch)
            at, units, tail = number(docs, model)
            previous = before(model.unit_class[units], sizes, end)
            keys, found = np.unique(at[at >= 0] * CLASSES + previous[at >= 0], return_counts=True)
            table[keys] += found
            rare.update(zip(tail, previous[at < 0].tolist()))
            if len(rare) > COUNTED:
                yield rows([w for w, _ in rare], [p for _, p in rare], list(rare.values()))
                rare.clear()
        keys = np.nonzero(table)[0]
        yield rows([words[k] for k in (keys // CLASSES).tolist()], keys % CLASSES, table[keys])
        yield rows([w for w, _ in rare], [p for _, p in rare], list(rare.values()))

    def rows(words: list[bytes], previous: list[int], found: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(previous, pa.int32()),
                                           pa.array(found, pa.int64())], names=["word", "previous", "found"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SimpleNamespace(**shared.value)
        for batch in batches:
            _, units, _ = number([batch["word"].to_pylist()], model)
            counts = np.stack([batch[f"p{p}"].to_numpy() for p in range(CLASSES)], axis=1)
            own = ((counts + usual[units]) @ likely).argmax(1)
            own = np.where(units < WORD_UNITS, model.unit_class[units], own)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * CLASSES, pa.int32()),
                                             pa.array(counts.ravel()))
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(counts.sum(1)), lists, pa.array(own, pa.int32())],
                                             names=["word", "n", "before", "class"])

    counted = docs.select("text").mapInArrow(count, "word binary, previous int, found long")
    wide = counted.groupBy("word").agg(*(F.sum(F.when(F.col("previous") == p, F.col("found")).otherwise(0)).alias(f"p{p}")
                                         for p in range(CLASSES)))
    return wide.mapInArrow(choose, "word binary, n long, before array<long>, class int")


def number(docs: list[list[bytes]], model: ClassModel) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number in the head (or -1) and unit of each word; the words outside the head."""
    words = list(chain.from_iterable(docs))
    at = np.fromiter(map(model.head.get, words, repeat(-1)), np.int64, len(words))
    rest = np.nonzero(at < 0)[0]
    tail = [words[i] for i in rest.tolist()]
    units = model.units[at] if len(model.units) else np.zeros(len(at), np.int64)
    units[rest] = np.fromiter((model.endings.get(w[-ENDING_BYTES:], UNITS - 1) for w in tail),
                              np.int64, len(tail))
    return at, units, tail


def read_words(batch: pa.RecordBatch) -> tuple[list[list[bytes]], np.ndarray]:
    docs = [[*(text.lower().split() if text else ()), END] for text in text_bytes(batch)]
    return docs, np.fromiter(map(len, docs), np.int64, len(docs))


def before(values: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The value before each one in its text; ``start`` at the first."""
    previous = np.roll(values, 1)
    previous[np.cumsum(sizes) - sizes] = start
    return previous


def count_pairs(docs: DataFrame, model: ClassModel) -> np.ndarray:
    """How often each unit follows each other one, over all texts.  What a task sends has the
    size of the table, a few MB once compressed, however much it has read."""
    shared = docs.sparkSession.sparkContext.broadcast(for_workers(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = SimpleNamespace(**shared.value), np.zeros(UNITS * UNITS, np.int64)
        end = int(model.units[model.head[END]]) if END in model.head else UNITS - 1
        for batch in slices(batches):
            docs, sizes = read_words(batch)
            _, units, _ = number(docs, model)
            counts += np.bincount(before(units, sizes, end) * UNITS + units, minlength=UNITS * UNITS)
        for k, block in enumerate(counts.reshape(-1, UNIT_BLOCK * UNITS)):
            if block.any():
                yield pa.RecordBatch.from_pydict({"block": [k], "counts": [block.tobytes()]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in group["counts"])
        return pa.table({"block": group["block"][:1], "counts": [total.tobytes()]})

    kind = "block long, counts binary"
    sums = docs.select("text").mapInArrow(run, kind).groupBy("block").applyInArrow(lambda g: add(g), kind)
    pairs = np.zeros((UNITS // UNIT_BLOCK, UNIT_BLOCK * UNITS))
    for row in sums.toLocalIterator():
        pairs[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return pairs.reshape(UNITS, UNITS)


def for_workers(model: ClassModel) -> dict:
    """What workers need of the model, as plain values: they may lack this package."""
    return {**vars(model), "words": None}


def exchange(pairs: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Class of every unit, from how often one follows another.

    Units start in turn in each class and move, the most frequent first, to the class that gives
    the pairs of neighbouring classes the highest likelihood, until a sweep moves none."""

    def f(x):
        return x * np.log(np.maximum(x, 1))

    found = np.arange(len(pairs)) % classes
    member = np.eye(classes)[found]
    table = member.T @ pairs @ member
    into = np.ascontiguousarray(pairs.T)
    busy = [u for u in np.argsort(-pairs.sum(1), kind="stable") if pairs[u].any() or into[u].any()]
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in busy:
            own, self = found[u], pairs[u, u]
            after = np.bincount(found, pairs[u], classes)
            ahead = np.bincount(found, into[u], classes)
            after[own] -= self
            ahead[own] -= self
            table[own] -= after
            table[:, own] -= ahead
            table[own, own] -= self
            corner = table[every, every]
            gain = (f(table + after) - f(table)).sum(1) + (f(table + ahead[:, None]) - f(table)).sum(0)
            gain += f(corner + after + ahead + self) - f(corner + after) - f(corner + ahead) + f(corner)
            rows, columns = table.sum(1), table.sum(0)
            gain -= f(rows + after.sum() + self) - f(rows) + f(columns + ahead.sum() + self) - f(columns)
            best = int(gain.argmax())
            table[best] += after
            table[:, best] += ahead
            table[best, best] += self
            found[u] = best
            moved += best != own
        if not moved:
            break
    return found


def score(docs: DataFrame, model: ClassModel, keep: list[str]) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score`` and
    ``score`` to the kept columns: log10 probabilities of the whole text, of words by their
    counts alone and by the class model.  An empty or null text is its end alone.  Kept columns
    of these names are replaced."""
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    keep = [c for c in keep if c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(for_workers(model))
    base = math.log10(model.tokens + 0.5 * (model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SimpleNamespace(**shared.value)
        logs = np.log10(np.append(model.counts, 0) + 0.5)
        end = int(model.unit_class[model.units[model.head[END]]]) if END in model.head else 0
        for batch in slices(batches):
            docs, sizes = read_words(batch)
            at, units, tail = number(docs, model)
            previous = before(model.unit_class[units], sizes, end)
            known = np.where(at < 0, 0, logs[at])
            classes = model.classes[at] if len(model.classes) else np.zeros(len(at), np.int64)
            steps = np.where(at < 0, 0, known + model.inside[classes] + model.step[previous, classes])
            # Classes of the words outside the head come with their counts; an unseen word has its ending's.
            rest = at < 0
            tail = pa.StructArray.from_arrays(
                [pa.array(tail, pa.binary()), pa.array(previous[rest], pa.int32()),
                 pa.array(model.unit_class[units[rest]], pa.int32())], ["word", "previous", "guess"])
            starts = np.cumsum(sizes) - sizes
            cuts = np.cumsum(np.add.reduceat(at < 0, starts, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in keep] + [
                    pa.array(sizes), pa.array(np.add.reduceat(at >= 0, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(known, starts) - base * sizes),
                    pa.array(np.add.reduceat(steps, starts)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), tail)],
                names=[*keep, "n_tokens", "n_known", "base_score", "score", "_tail"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    kind = f"{kept}, n_tokens long, n_known long, base_score double, score double, "
    kind += "_tail array<struct<word: binary, previous: int, guess: int>>"
    parts = docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, kind)
    parts = save(parts.withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = parts.select("_row", F.explode("_tail").alias("own")).select("_row", "own.*")
    rare = rare.join(model.words.select("word", "n", "class"), "word", "left")
    own = F.coalesce("class", "guess")
    chance = F.lit((model.step + model.inside).ravel().tolist())[F.col("previous") * CLASSES + own]
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = rare.groupBy("_row").agg(F.count("n").alias("_known"), F.sum(log).alias("_log"), F.sum(log + chance).alias("_all"))
    return parts.join(rare, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_log", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_all", F.lit(0.0))).alias("score"))
