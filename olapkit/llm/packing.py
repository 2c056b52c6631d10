"""Packing of tokenised documents into training sequences of a fixed capacity.

A plan is made for lengths, not documents: how many pieces there are of each length is all it
needs, at most ``capacity`` numbers whatever the size of the corpus.  The longest piece left leaves a
gap; an index of the sums of one, two and three available lengths tells which of them fill it
exactly, and as many sequences as the supply allows are made alike.  Where nothing fits exactly, the
longest piece that fits is added and the rest of the gap is looked up anew.  Each piece then finds its
place from its number among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from olapkit.llm.byte_pairs import SPLIT
from olapkit.llm.common import save, slices

#: White space as Unicode defines it; the tokenizer splits its text there.
SPACE = (r"\t-\r \x85\xa0\u1680\u2000-\u200a"
         r"\u2028\u2029\u202f\u205f\u3000")
#: Runs of text that the tokenizer never joins with their neighbours.
UNIT = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Encoded runs that a worker remembers, some 200 bytes each.
CACHE_UNITS = 400_000
SLICE_BYTES = 1 << 20
#: Pieces of equal length are numbered in this many groups, so that a common length is no hot key.
GROUPS = 512


def default_tokenizer() -> str:
    """The tokenizer file of the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str) -> list[bytes]:
    """Read the tokens, by id, of a byte-level BPE tokenizer file whose ids follow its merges.

    Encoding can then merge whichever neighbours form the token of the smallest id.  That gives the
    ids of the file's own list of merges if each token, encoded by that list, is itself; a
    file for which it is not is refused."""
    tokenizer = Tokenizer.from_file(path)
    names = tokenizer.get_vocab(with_added_tokens=False)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    names = sorted(names.keys() - special, key=names.get)
    found = tokenizer.model
    if any([t.id for t in found.tokenize(name)] != [i] for i, name in enumerate(names)):
        raise ValueError(f"the ids in {path} do not follow its merges")
    # The file writes a byte as its Latin-1 character if that is printable, others from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return [bytes(map(byte.__getitem__, name)) for name in names]


class Encoded(dict):
    """Ids of each run as little-endian 32-bit integers, encoded when first looked up."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(unit)
        self[unit] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def cut_tokens(docs: DataFrame, tokens: list[bytes], keep: list[str], end_token: int = 2,
               capacity: int = 1024, text_column: str = "text") -> DataFrame:
    """Encode each text, add the end token and cut what is longer than ``capacity``.

    Returns the kept columns with ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit integers).  All pieces of a document are full but
    the first.  Null and empty texts are one piece that holds the end token only.  Strings of
    special tokens are ordinary text.  Kept columns with the names of new ones are replaced.

    Each distinct run of characters between two spaces is encoded once while a worker remembers
    it.  That gives the ids of whole texts: nothing is merged across such a boundary."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    fields = [StructField("piece", IntegerType()), StructField("start", LongType()),
              StructField("length", LongType()), StructField("token_ids", BinaryType())]
    kept = [c for c in keep if c not in {f.name for f in fields}]
    schema = StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {token: i for i, token in enumerate(shared.value)}
        encode = tiktoken.Encoding("", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        known = Encoded(encode)
        end = np.array([end_token], "<u4").tobytes()
        for batch in slices(batches, text_column, SLICE_BYTES):
            owner, piece, start, length, data = [], [], [], [], []
            for row, text in enumerate(batch[text_column].to_pylist()):
                ids = b"".join(map(known.__getitem__, UNIT.findall(text or ""))) + end
                size, cut = len(ids) // 4, 0
                while cut < size:
                    stop = cut + (size - cut - 1) % capacity + 1
                    owner.append(row)
                    piece.append(piece[-1] + 1 if cut else 0)
                    start.append(cut)
                    length.append(stop - cut)
                    data.append(ids[4 * cut:4 * stop])
                    cut = stop
            if len(known) > CACHE_UNITS:
                known.clear()
            rows = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(rows) for c in kept), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(data, pa.binary())], names=schema.names)

    return docs.select(*dict.fromkeys([*kept, text_column])).mapInArrow(run, schema)


def exact_fill(gap: int, left: np.ndarray, pairs: np.ndarray) -> list[int]:
    """One, two or three lengths with a supply whose sum is the gap, or none.

    ``pairs[n]`` is positive where two lengths may have the sum n.  Long pieces are taken first:
    short ones serve later gaps best."""
    if left[gap]:
        return [gap]
    for a in [0, *available(left, gap - 2)]:
        rest = gap - a
        if not pairs[rest] or a > 0 and not left[a]:
            continue
        first = np.arange(rest - 1, (rest - 1) // 2, -1)
        need = 1 + (first == rest - first) + (first == a)
        fits = (left[first] >= need) & (left[rest - first] >= 1 + (rest - first == a))
        if fits.any():
            longest = int(first[fits.argmax()])
            return [a, longest, rest - longest] if a else [longest, rest - longest]
    return []


def available(left: np.ndarray, most: int) -> list[int]:
    """Lengths with a supply up to ``most``, longest first."""
    return np.nonzero(left[:max(0, most + 1)])[0][::-1].tolist()


def fill_sequence(longest: int, left: np.ndarray, pairs: np.ndarray) -> list[int]:
    """Lengths of one sequence that begins with the given one; they are taken from ``left``."""
    chosen, gap = [longest], len(left) - 1 - longest
    left[longest] -= 1
    while gap:
        found = exact_fill(gap, left, pairs) or available(left, gap)[:1]
        if not found:
            break
        for length in found:
            left[length] -= 1
        chosen += found
        gap -= sum(found)
    return chosen


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go; ``counts[n]`` of them have length n.

    Returns rows of length, first piece, pieces a sequence, first sequence and offset, sorted: from
    its first piece on, each row deals the pieces of its length to successive sequences."""
    left, used = counts.copy(), np.zeros(len(counts), np.int64)
    have = np.nonzero(left)[0]
    pairs = np.bincount((have[:, None] + have).ravel(), minlength=2 * len(counts))
    rows, sequence = [], 0
    for longest in range(len(counts) - 1, 0, -1):
        while left[longest]:
            lengths, each = np.unique(fill_sequence(longest, left.copy(), pairs), return_counts=True)
            alike = int((left[lengths] // each).min())
            offset = 0
            for length, n in zip(lengths.tolist(), each.tolist()):
                rows.append((length, used[length], n, sequence, offset))
                offset += length * n
                used[length] += alike * n
                left[length] -= alike * n
                if not left[length]:
                    pairs[length + np.nonzero(left)[0]] -= 2
                    pairs[2 * length] -= 1
            sequence += alike
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Give every row with a ``length`` a place in a sequence of at most ``capacity``.

    Adds ``sequence_id`` (from 0, without gaps) and ``offset``; the rows of a sequence follow each
    other from offset 0 without gaps.  ``order`` names columns that tell rows apart; rows equal in
    all of them change places freely.  Rows without length, or of length 0, take no place and get
    nulls.  A length over the capacity is an error.  Existing columns with the new names are
    replaced."""
    pieces = pieces.drop("sequence_id", "offset")
    rows = save(pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(GROUPS))), "pieces")
    found = rows.where("length > 0").groupBy("length", "_group").count().toArrow()
    length, group, number = (found[c].to_numpy().astype(np.int64) for c in found.column_names)
    if len(length) and length.max() > capacity:
        raise ValueError(f"a piece of length {length.max()} exceeds the capacity of {capacity}")
    table = np.zeros((capacity + 1, GROUPS), np.int64)
    table[length, group] = number
    shared = rows.sparkSession.sparkContext.broadcast(
        (np.cumsum(table, axis=1) - table, plan_sequences(table.sum(1))))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        key = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            length, group, number = (np.nan_to_num(batch[c].to_numpy(zero_copy_only=False)).astype(np.int64)
                                     for c in ("length", "_group", "_number"))
            placed = length > 0
            length = length[placed]
            piece = before[length, group[placed]] + number[placed] - 1
            _, first, each, sequence, offset = plan[np.searchsorted(key, length << 44 | piece, "right") - 1].T
            piece = piece - first
            new = np.zeros((2, len(placed)), np.int64)
            new[:, placed] = sequence + piece // each, offset + piece % each * length
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept),
                                              *(pa.array(x, pa.int64(), mask=~placed) for x in new)], names=schema.names)

    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    return rows.withColumn("_number", number).mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ``token_ids`` of each sequence, joined in the order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("token_ids"))
