"""A streaming source of text files taken once each, in the order of their names.

Spark's own file streams order files by modification time.  Log shippers number their files instead,
and a queue that is read by name needs one position only: the last name taken.  That name is this
source's offset, kept in the query's checkpoint, so a restarted query goes on behind it.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# The reader runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines in a record batch.
BATCH_LINES = 10_000


class FilePart(InputPartition):
    def __init__(self, name: str):
        self.name = name


class OrderedFileReader(DataSourceStreamReader):
    """A batch holds all files behind the last name taken, one task each."""

    def __init__(self, options: dict[str, str]):
        self.path, self.glob = options["path"], options.get("glob", "*")

    def folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def names(self) -> list[str]:
        """Names below the folder in order, without hidden and temporary files."""
        store, root = self.folder()
        found = store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        names = (f.path.removeprefix(root).lstrip("/") for f in found if f.type == fs.FileType.File)
        return sorted(n for n in names if fnmatch(n.rsplit("/", 1)[-1], self.glob)
                      and not any(part.startswith((".", "_")) for part in n.split("/")))

    def initialOffset(self) -> dict:
        return {"last": ""}

    def latestOffset(self) -> dict:
        return {"last": max(self.names(), default="")}

    def partitions(self, start: dict, end: dict) -> list[FilePart]:
        return [FilePart(n) for n in self.names() if start["last"] < n <= end["last"]]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        store, root = self.folder()
        with store.open_input_stream(f"{root}/{partition.name}") as raw:
            number, lines = 0, []
            for line in io.TextIOWrapper(raw, encoding="utf-8", errors="replace"):
                lines.append(line.removesuffix("\n"))
                if len(lines) == BATCH_LINES:
                    yield self.batch(partition.name, number, lines)
                    number, lines = number + len(lines), []
            if lines or not number:
                yield self.batch(partition.name, number, lines)

    def batch(self, name: str, before: int, lines: list[str]) -> pa.RecordBatch:
        """Numbered lines; a file without any gives its name with a null line and number 0."""
        numbers = range(before + 1, before + len(lines) + 1) if lines else [0]
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(numbers), pa.string()), pa.array(numbers, pa.int64()),
             pa.array(lines or [None], pa.string())], names=["file_name", "line_number", "line"])


class OrderedFiles(DataSource):
    """Options: ``path``, the folder (any address that Arrow reads), and ``glob``, a pattern that the
    last part of a name matches.  A file that lands under a name before the last one taken is
    skipped.  Files may be removed once they are taken, but for the newest."""

    @classmethod
    def name(cls) -> str:
        return "ordered_files"

    def schema(self) -> str:
        return "file_name string, line_number long, line string"

    def streamReader(self, schema) -> OrderedFileReader:
        return OrderedFileReader(self.options)


def ordered_file_stream(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The lines of the folder's files as a stream: ``file_name``, ``line_number`` (from 1), ``line``."""
    spark.dataSource.register(OrderedFiles)
    return spark.readStream.format("ordered_files").option("path", folder).option("glob", glob).load()
