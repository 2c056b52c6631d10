"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Documents and shingles form a sparse incidence matrix, and the number of shingles two documents
share is an entry of its product with its transpose.  The product is never formed whole:

1. A document can only link with another if enough of its shingles occur elsewhere.  Counting
   that, block by block of shingle hashes, leaves out most documents.
2. Of the rest, equal sets are joined into one.  Each set lists its rarest shingles, as many as
   any partner must hit at least once; sets that meet there form candidate groups.
3. Within a group, blocks of documents are multiplied, columns block by block, and pairs that can
   no longer reach the bound given by their sizes are discarded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from olapkit.llm.common import few_ids, save, slices, text_bytes
from olapkit.llm.components import components

#: Shingles that a task gathers before it sends their hashes to the blocks.
GATHERED = 2_000_000
#: Text bytes for each block of shingle hashes.
BLOCK_BYTES = 4 << 20
#: Documents on each side of a product, and columns multiplied at once.
BLOCK_DOCS, BLOCK_COLUMNS = 256, 4096
MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """64-bit hash of each word, computed when first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    hashes = WordHashes()
    docs = [t.lower().split() if t else [] for t in texts]
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(docs)), np.uint64, int(sizes.sum()))
    mixed = words.copy()
    for k in range(1, width):
        mixed = (mixed[:-1] ^ mixed[:-1] >> np.uint64(29)) * MIX[0] + words[k:] * MIX[1]
    mixed ^= mixed >> np.uint64(31)
    ends, sets = np.cumsum(sizes), []
    for words, size, end in zip(docs, sizes.tolist(), ends.tolist()):
        if size >= width:
            sets.append(np.unique(mixed[end - size:end - width + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(words))][:size], np.uint64))
    return sets


def needed(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Fewest shingles that a set of this size shares with any similar set."""
    return -(-size * percent // 100)


def count_shared(docs: DataFrame, width: int, blocks: int) -> DataFrame:
    """Per document: ``n_shingles``, and an upper bound ``shared`` of those that other documents
    have too.

    A task looks for equal shingles among its own documents first and sends each hash once, so a
    passage or a copy that fills the corpus costs a block one entry a task."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, gathered = [], [], 0
        for batch in slices(batches):
            for i, own in zip(batch["id"].to_pylist(), shingle_sets(text_bytes(batch), width)):
                ids.append(i)
                sets.append(own)
                gathered += len(own)
                if gathered >= GATHERED or len(ids) == 1 << 16:
                    yield from rows(np.array(ids), sets)
                    ids, sets, gathered = [], [], 0
        if ids:
            yield from rows(np.array(ids), sets)

    def rows(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        hashes, doc = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, doc = hashes[order], doc[order]
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
        alone = first & np.concatenate([first[1:], [True]])[:len(hashes)]
        stats = np.stack([ids, sizes, np.bincount(doc[~alone], minlength=len(sets))]).tobytes()
        batch = xxhash.xxh3_64_intdigest(stats) >> 1
        yield packed(-1 - batch % blocks, batch, stats, b"")
        # A hash found here more than once is sent without owners: they are counted already.
        for kept, owned in ((alone, True), (first & ~alone, False)):
            part, owner = hashes[kept], doc[kept]
            block = ((part >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            for at in np.split(order, np.nonzero(np.diff(block[order]))[0] + 1) if len(part) else []:
                # The block is known and a false match only adds to an upper bound: 32 bits do.
                yield packed(int(block[at[0]]), batch, owner[at].tobytes() if owned else b"",
                             part[at].astype(np.uint32).tobytes())

    def packed(block: int, batch: int, owners: bytes, hashes: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": [block], "batch": [batch], "owners": [owners],
                                           "hashes": [hashes]})

    def match(group: pa.Table) -> pa.Table:
        """Owners of the hashes that more than one batch has sent."""
        if group["block"][0].as_py() < 0:
            return group
        hashes = [np.frombuffer(x, np.uint32) for x in group["hashes"].to_pylist()]
        ends = np.cumsum([len(x) for x in hashes])
        _, at, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        shared = np.split(counts[at] > 1, ends[:-1])
        owners = [np.frombuffer(x, np.uint16)[s].tobytes() if x else b""
                  for x, s in zip(group["owners"].to_pylist(), shared)]
        return pa.table({"block": group["block"], "batch": group["batch"],
                         "owners": pa.array(owners, pa.binary()),
                         "hashes": pa.nulls(len(owners), pa.binary())})

    def total(group: pa.Table) -> pa.Table:
        """Shared shingles of each document of a batch."""
        owned = np.array(group["block"]) >= 0
        parts = group["owners"].to_pylist()
        stats = np.frombuffer(parts[int((~owned).argmax())], np.int64).reshape(3, -1)
        found = np.frombuffer(b"".join(x for x, own in zip(parts, owned) if own), np.uint16)
        return pa.table({"id": stats[0], "n_shingles": stats[1],
                         "shared": stats[2] + np.bincount(found, minlength=stats.shape[1])})

    kind = "block long, batch long, owners binary, hashes binary"
    found = (docs.mapInArrow(send, kind).groupBy("block").applyInArrow(lambda group: match(group), kind)
             .groupBy("batch").applyInArrow(lambda group: total(group),
                                            "id long, n_shingles long, shared long"))
    return found.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.sum("shared").alias("shared"))


def list_sets(docs: DataFrame, width: int) -> DataFrame:
    """Each document's shingle hashes and a digest of the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.astype(np.int64) for s in shingle_sets(text_bytes(batch), width)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(sets, pa.list_(pa.int64()))], names=["id", "digest", "shingles"])

    return docs.mapInArrow(run, "id long, digest binary, shingles array<long>")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Columns ``node`` and ``root``: groups of sets outside which no set has a similar one."""
    size = F.size("shingles")
    pairs = sets.select("id", size.alias("n"), F.explode("shingles").alias("shingle"))
    common = pairs.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    need = F.ceil(F.col("n") * percent / 100)
    rare = (pairs.join(common, "shingle").groupBy("id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("known"))
            .where(F.size("known") >= need)
            .select("id", F.explode(F.slice("known", F.lit(1), (F.size("known") - need + 1).cast("int")))
                    .alias("key")))
    rare = save(rare.select("id", "key.shingle"), "rare")
    first = rare.groupBy("shingle").agg(F.min("id").alias("b"))
    return components(rare.join(first, "shingle").select(F.col("id").alias("a"), "b"))


def links_within(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two similar sets of a group, directly or not."""
    members = groups.select("root", F.col("node").alias("id"))
    members = members.union(groups.select("root", F.col("root").alias("id"))).distinct()
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts"))
    tiles = (members.join(parts, "root")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("id", "root", "part", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")))

    def link(group: pa.Table) -> pa.Table:
        part = group["part"].to_numpy()
        left, right = np.nonzero(part == group["i"][0].as_py())[0], np.nonzero(part == group["j"][0].as_py())[0]
        ids = group["id"].to_numpy()
        found = similar([s.values.to_numpy() for s in group["shingles"]], left, right, percent)
        return pa.table({"a": ids[found[0]], "b": ids[found[1]]})

    return (tiles.join(sets.select("id", "shingles"), "id").groupBy("root", "i", "j")
            .applyInArrow(lambda group: link(group), "a long, b long"))


def similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
            percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the similar pairs between two blocks of documents."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    doc = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    doc, column = doc[count[column] > 1], column[count[column] > 1]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], np.unique(column[order], return_inverse=True)[1]
    # |a & b| * 100 >= percent * |a | b| is |a & b| * (100 + percent) >= percent * (|a| + |b|).
    need = percent * (sizes[left][:, None] + sizes[right]) / (100 + percent)
    overlap = np.zeros((len(left), len(right)), np.float32)
    rest = np.bincount(doc, minlength=len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        possible = overlap + np.minimum(rest[left][:, None], rest[right]) >= need - 1e-3
        if not possible.any():
            break
        rows, columns = np.nonzero(possible.any(1))[0], np.nonzero(possible.any(0))[0]
        a, b = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        tile = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        tile[doc[a:b], column[a:b] - start] = 1
        overlap[np.ix_(rows, columns)] += tile[left[rows]] @ tile[right[columns]].T
        rest -= np.bincount(doc[a:b], minlength=len(sets))
    joined = overlap.astype(np.int64) * (100 + percent) >= percent * (sizes[left][:, None] + sizes[right])
    return forest(left, right, joined)


def forest(left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of breadth-first trees that connect what ``joined`` connects."""
    a, b = [], []
    todo = np.ones(joined.shape[1], bool)
    unseen = joined.any(1)
    while unseen.any():
        row = int(unseen.argmax())
        unseen[row], wave = False, np.array([row])
        while len(wave):
            reached = joined[wave] & todo
            columns = np.nonzero(reached.any(0))[0]
            a.append(left[wave[reached[:, columns].argmax(0)]])
            b.append(right[columns])
            todo[columns] = False
            back = joined[:, columns] & unseen[:, None]
            rows = np.nonzero(back.any(1))[0]
            a.append(left[rows])
            b.append(right[columns[back[rows].argmax(1)]] if len(rows) else rows)
            unseen[rows], wave = False, rows
    return (np.concatenate(a), np.concatenate(b)) if a else (left[:0], right[:0])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar text, directly or through others.

    A document's set holds its distinct shingles of ``width`` words (white space between, A-Z
    lowered); a shorter text is one shingle.  Two documents link if the shared shingles are at
    least ``percent`` of all that either has.  Returns the id, ``n_shingles`` and
    ``component_id``, the smallest id of the group.  Null and empty texts have no shingles and
    link with nothing, as do rows without id, which are left out.  Rows that repeat an id count
    as one document."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.where("id is not null")
    size = rows.agg(F.sum(F.length(F.col("text").cast("binary")))).first()[0] or 0
    stats = save(count_shared(rows, width, size // BLOCK_BYTES + 1), "stats")
    bound = F.ceil(F.col("n_shingles") * percent / 100)
    close = stats.where((F.col("n_shingles") > 0) & (F.col("shared") >= bound)).select("id")
    sets = save(list_sets(rows.join(few_ids(close), "id", "left_semi"), width), "sets")
    equal = sets.groupBy("digest").agg(F.min("id").alias("b"))
    copies = sets.select("id", "digest").join(equal, "digest").select(F.col("id").alias("a"), "b")
    single = sets.join(equal.select(F.col("b").alias("id")), "id", "left_semi").select("id", "shingles")
    groups = candidate_groups(single, percent)
    found = components(links_within(groups, single, percent).union(copies))
    return (stats.join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("root", "id").alias("component_id")))
