"""Texts as seekable compressed frames, and their transformation for filling in the middle.

A text is stored as independent zstandard frames of a fixed number of code points, each with the
number of code points before it.  To move a text's middle to its end, only the frames that a cut
runs through are decompressed; all others change place as they are.  The frames of a result in
order are themselves a valid compressed file of the new text, which digests read frame by frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, LongType, StringType, StructField,
                               StructType)

from olapkit.llm.common import map_text

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Code points in a frame: a cut decompresses this much, and a worker holds it at once.
FRAME_UNITS = 1 << 15
#: Rows whose frames a worker handles together.
ROWS_AT_ONCE = 256
FRAMES = ArrayType(StructType([StructField("start", LongType()), StructField("data", BinaryType())]))


def store_frames(docs: DataFrame, keep: list[str], frame_units: int = FRAME_UNITS,
                 marks: tuple[str, ...] = MARKS, text_column: str = "text") -> DataFrame:
    """Add ``n`` (code points of the text), ``marked`` (whether it holds one of the marks) and
    ``frames``: the compressed pieces of the text in order, each with its first code point.

    A null text counts as empty; an empty text has no frames.  Existing columns with the names of
    new ones are replaced."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        compress = zstandard.ZstdCompressor().compress
        sizes, marked, first, starts, data = [], [], [0], [], []
        for text in batch[text_column].to_pylist():
            text = text or ""
            sizes.append(len(text))
            marked.append(any(mark in text for mark in marks))
            for start in range(0, len(text), frame_units):
                starts.append(start)
                data.append(compress(text[start:start + frame_units].encode("utf-8", "replace")))
            first.append(len(starts))
        return [pa.array(sizes, pa.int64()), pa.array(marked, pa.bool_()), frame_lists(first, starts, data)]

    fields = [StructField("n", LongType()), StructField("marked", BooleanType()), StructField("frames", FRAMES)]
    return map_text(docs, run, fields, keep, text_column)


def frame_lists(first: list[int], starts: list[int], data: list[bytes]) -> pa.Array:
    """Frames end to end as one list for each row; ``first`` has where each row begins."""
    frames = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(data, pa.binary())], ["start", "data"])
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), frames)


def draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(stored: DataFrame, keep: list[str], id_column: str = "doc_id", seed: int = 1,
                 moved_percent: int = 90, suffix_first_percent: int = 20,
                 marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Cut each stored text at two places and put its middle last.

    Adds ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the frames of the new text.
    ``psm`` gives mark, prefix, mark, suffix, mark, middle; ``spm`` mark, suffix, mark, prefix, mark,
    middle, with the marks of each part; ``plain`` is the text as it was, for empty texts, texts
    that hold a mark and those not drawn, whose counts are null.  Cuts and forms depend on the seed
    and the id only, so a repeated run or row gives the same; rows without id share their draws."""
    one, two, moved, order = draws(id_column, seed)
    ends = [h % (F.col("n") + 1) for h in (one, two)]
    form = (F.when((F.col("n") == 0) | F.col("marked") | (moved % 100 >= moved_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix, end = F.least(*ends), F.greatest(*ends)
    cut = stored.withColumns({"form": form, "prefix_chars": prefix, "middle_chars": end - prefix})
    plain = F.col("form") == "plain"
    cut = cut.withColumns({c: F.when(~plain, F.col(c)) for c in ("prefix_chars", "middle_chars")})

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        pack = zstandard.ZstdCompressor().compress
        unpack = zstandard.ZstdDecompressor().decompress
        packed = {mark: pack(mark.encode()) for mark in marks}
        first, starts, data = [0], [], []
        columns = (batch[c].to_pylist() for c in ("frames", "n", "form", "prefix_chars", "middle_chars"))
        for frames, n, form, prefix, middle in zip(*columns):
            if form == "plain":
                parts = [(None, 0, n)]
            else:
                parts = [(marks[0], 0, prefix), (marks[1], prefix + middle, n)][::1 if form == "psm" else -1]
                parts.append((marks[2], prefix, prefix + middle))
            at = 0
            for mark, begin, end in parts:
                if mark:
                    starts.append(at)
                    data.append(packed[mark])
                    at += len(mark)
                for start, frame in select(frames, n, begin, end, pack, unpack):
                    starts.append(at + start - begin)
                    data.append(frame)
                at += end - begin
            first.append(len(starts))
        return [frame_lists(first, starts, data)]

    carried = dict.fromkeys([*(c for c in keep if c != "output"), "form", "prefix_chars", "middle_chars"])
    return map_rows(cut, run, [StructField("output", FRAMES)], list(carried), ["frames", "n"])


def select(frames: list[dict], n: int, begin: int, end: int, pack: Callable[[bytes], bytes],
           unpack: Callable[[bytes], bytes]) -> Iterator[tuple[int, bytes]]:
    """The code points from ``begin`` to ``end`` as frames, each with its place in the text.
    Frames that lie inside are returned as they are."""
    for k, frame in enumerate(frames):
        start = frame["start"]
        stop = frames[k + 1]["start"] if k + 1 < len(frames) else n
        if begin <= start and stop <= end:
            yield start, frame["data"]
        elif max(start, begin) < min(stop, end):
            text = unpack(frame["data"]).decode()[max(0, begin - start):end - start]
            yield max(start, begin), pack(text.encode())


def map_rows(frame: DataFrame, function: Callable[[pa.RecordBatch], list[pa.Array]],
             fields: list[StructField], keep: list[str], used: list[str]) -> DataFrame:
    """Append columns computed from a few rows at a time of the kept and used columns."""
    schema = StructType([frame.schema[c] for c in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *function(part)], names=schema.names)

    return frame.select(*dict.fromkeys([*keep, *used])).mapInArrow(run, schema)


def original_order(frames: list[dict], form: str, marks: tuple[str, str, str],
                   unpack: Callable[[bytes], bytes]) -> list[dict]:
    """The frames of a result without its marks, in the order of the text that it was made from.

    A mark stands in a frame of its own.  No text with a mark is ever cut, so a frame that reads
    like one is one."""
    if form == "plain":
        return frames
    parts: dict[str, list[dict]] = {}
    for k, frame in enumerate(frames):
        mark = None
        if k + 1 == len(frames) or frames[k + 1]["start"] - frame["start"] <= max(map(len, marks)):
            text = unpack(frame["data"])
            mark = next((m for m in marks if text == m.encode()), None)
        if mark:
            part = parts.setdefault(mark, [])
        else:
            part.append(frame)
    return parts[marks[0]] + parts[marks[2]] + parts[marks[1]]


def add_digests(moved: DataFrame, keep: list[str], marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``output_sha256`` and ``restored_sha256``: SHA-256 of the new text and of the original
    rebuilt from it, both read one frame at a time."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        unpack = zstandard.ZstdDecompressor().decompress

        def digest(frames: list[dict]) -> str:
            total = hashlib.sha256()
            for frame in frames:
                total.update(unpack(frame["data"]))
            return total.hexdigest()

        rows = list(zip(batch["output"].to_pylist(), batch["form"].to_pylist()))
        return [pa.array([digest(frames) for frames, _ in rows], pa.string()),
                pa.array([digest(original_order(frames, form, marks, unpack)) for frames, form in rows], pa.string())]

    fields = [StructField("output_sha256", StringType()), StructField("restored_sha256", StringType())]
    return map_rows(moved, run, fields, keep, ["output", "form"])


def unpack_texts(stored: DataFrame, keep: list[str], frames_column: str = "output") -> DataFrame:
    """Add ``text``: the frames of a column decompressed and joined."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        unpack = zstandard.ZstdDecompressor().decompress
        return [pa.array([b"".join(unpack(f["data"]) for f in frames or ()).decode()
                          for frames in batch[frames_column].to_pylist()], pa.string())]

    return map_rows(stored, run, [StructField("text", StringType())], [c for c in keep if c != "text"],
                    [frames_column])
