"""Helpers shared by the text operators: bounded slices of text, appended columns,
intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from olapkit.session import new_job_dir

#: Ids that may be sent to every executor: some 50 MB there.
BROADCAST_IDS = 2_000_000
#: Bytes of text that a Python worker turns into words at once.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds at most ``limit`` bytes of ``column``,
    or a single row.  Whole rows only: a long text is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The column's UTF-8 bytes, one object per row."""
    return batch[column].cast(pa.binary()).to_pylist()


def map_text(docs: DataFrame, function: Callable[[pa.RecordBatch], Sequence[pa.Array]],
             fields: Sequence[StructField], keep: Sequence[str], text: str = "text",
             limit: int = SLICE_BYTES) -> DataFrame:
    """Append columns that ``function`` computes from slices of the documents.

    ``keep`` names the input columns to carry over.  A kept column that has the name of a new
    one is replaced.  No shuffle: rows stay in their partitions."""
    new = [f.name for f in fields]
    kept = [c for c in keep if c not in new]
    schema = StructType([docs.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, limit):
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in kept] + list(function(batch)), names=kept + new)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def save(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and read it back, which
    cuts the lineage: a lost executor costs its own tasks only."""
    spark = frame.sparkSession
    path = f"{new_job_dir(spark, 'llm')}/{name}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def few_ids(ids: DataFrame) -> DataFrame:
    """Mark a single column of ids for a broadcast join if a count shows it to be small, which
    spares the texts on the other side a shuffle; a longer list is joined as usual."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
