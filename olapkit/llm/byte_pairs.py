"""Byte-level BPE through sentencepiece.

A rank file lists byte sequences in the order in which they were merged.  The same vocabulary is
serialised here as a sentencepiece BPE model: every byte stands as one character, a piece's score
is its negative rank, so the merge of lowest rank comes first, and normalisation leaves the text
alone.  A text is split by the vocabulary's pattern, each piece is encoded by itself, and ids are
turned back into bytes by the inverse mapping.
"""

from __future__ import annotations

import base64
import os
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from olapkit.llm.common import map_text

#: The split pattern published with the vocabulary files.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters that stand for the bytes 0 to 255: letters that no rule treats as white space.
BYTE_CHARACTERS = {b: chr(0x100 + b) for b in range(256)}
#: Encoded pieces that a worker remembers, some 200 bytes each.
CACHE_PIECES = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the serialised model, and the tokens that merging alone does not
    reach (a piece equal to a token is that token)."""
    tokens: tuple[bytes, ...]
    model: bytes
    whole: tuple[tuple[bytes, int], ...]
    split: str


def field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a length-delimited value, a varint or a 32-bit float."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes(out + bytes([value]))


def serialise(tokens: list[bytes]) -> bytes:
    """The sentencepiece model whose ids are the positions of the tokens; one more id, never
    produced, is the unknown piece that the format asks for."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [field(1, characters(t).encode()) + field(2, -float(i)) + field(3, normal)
              for i, t in enumerate(tokens)]
    pieces.append(field(1, b"<unk>") + field(2, 0.0) + field(3, unknown))
    trainer = field(3, bpe) + field(4, len(pieces)) + field(40, len(tokens))
    normalizer = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, p) for p in pieces) + field(2, trainer) + field(3, normalizer)


def characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def load_vocabulary(path: str, split: str = SPLIT) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line, ranks without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    tokens = [ranks[i] for i in range(len(ranks))]
    model = serialise(tokens)
    encoded = processor(model).encode([characters(t) for t in tokens], num_threads=1)
    whole = tuple((t, i) for i, (t, ids) in enumerate(zip(tokens, encoded)) if ids != [i])
    return Vocabulary(tuple(tokens), model, whole, split)


def default_ranks() -> str:
    """The rank file of the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Encoded(dict):
    """Ids of each piece as little-endian 32-bit integers, encoded when first looked up."""

    def __init__(self, model: bytes, whole: tuple[tuple[bytes, int], ...]):
        super().__init__()
        self.processor = processor(model)
        self.whole = {t: struct.pack("<I", i) for t, i in whole}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        ids = self.whole.get(data)
        if ids is None:
            ids = np.array(self.processor.encode(characters(data)), "<u4").tobytes()
        self[piece] = ids
        return ids


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str],
           text_column: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids as little-endian unsigned 32-bit integers, end to end, the
    layout in which training shards hold them.  Null and empty texts give no ids.  No special
    token is ever produced; their strings are ordinary text."""
    # Plain values only: a worker without this package cannot read an object of its classes.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.model, vocabulary.whole))
    pattern = vocabulary.split
    cache: list[Encoded] = []

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if not cache:
            cache.append(Encoded(*shared.value))
            cache.append(regex.compile(pattern).findall)
        encoded, split = cache
        ids = []
        for text in batch[text_column].to_pylist():
            ids.append(b"".join(map(encoded.__getitem__, split(text))) if text else b"")
            if len(encoded) > CACHE_PIECES:
                encoded.clear()
        return [pa.array(ids, pa.binary())]

    return map_text(docs, run, [StructField("token_ids", BinaryType())], keep, text_column)


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str],
           ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        token = shared.value.__getitem__
        texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))
                 for ids in batch[ids_column].to_pylist()]
        return [pa.array(texts, pa.binary())]

    return map_text(encoded, run, [StructField("decoded", BinaryType())], keep, ids_column)
