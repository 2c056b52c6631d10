"""Decoding schema-registry-framed Avro messages.

A framed message is one magic byte ``0``, a 4-byte big-endian schema ID and
the Avro binary encoding of one record written with that schema.  Writer
schemas are looked up by ID in a registry (a small mapping, shipped to the
executors with the function).  Records are decoded in an Arrow-batched
pandas UDF because the Spark Avro connector is not always on the classpath;
the decoder covers flat records of ``null``, ``boolean``, ``int``, ``long``,
``double``, ``string`` and unions of them, which is what the topics carry.
Fields are matched to the reader's columns by name; a reader column the
writer lacks is NULL.  A message that cannot be decoded gets an ``error``.
"""

from __future__ import annotations

import struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The decoder runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AvroDecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("payload truncated")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    return (result >> 1) ^ -(result & 1), pos


def _read_value(kind, buf: bytes, pos: int):
    if isinstance(kind, list):
        branch, pos = _read_long(buf, pos)
        if not 0 <= branch < len(kind):
            raise AvroDecodeError("bad union branch")
        return _read_value(kind[branch], buf, pos)
    if isinstance(kind, dict):
        kind = kind["type"]
    if kind == "null":
        return None, pos
    if kind in ("long", "int"):
        return _read_long(buf, pos)
    if kind == "boolean":
        if pos >= len(buf):
            raise AvroDecodeError("payload truncated")
        return buf[pos] != 0, pos + 1
    if kind == "double":
        if pos + 8 > len(buf):
            raise AvroDecodeError("payload truncated")
        return struct.unpack("<d", buf[pos:pos + 8])[0], pos + 8
    if kind == "string":
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise AvroDecodeError("payload truncated")
        return buf[pos:pos + n].decode("utf-8"), pos + n
    raise AvroDecodeError(f"unsupported type {kind}")


def decode_framed(message: bytes | None, registry: dict[int, dict]) -> tuple[int | None, dict]:
    """(schema_id, field values) of one framed message; raises on bad input."""
    if message is None or len(message) < 5:
        raise AvroDecodeError("message shorter than the 5-byte header")
    if message[0] != 0:
        raise AvroDecodeError(f"bad magic byte {message[0]}")
    schema_id = int.from_bytes(message[1:5], "big")
    schema = registry.get(schema_id)
    if schema is None:
        raise AvroDecodeError(f"unknown schema id {schema_id}")
    pos, values = 5, {}
    for f in schema["fields"]:
        values[f["name"]], pos = _read_value(f["type"], message, pos)
    if pos != len(message):
        raise AvroDecodeError("trailing bytes after the record")
    return schema_id, values


def decode_column(value: Column | str, registry: dict[int, dict],
                  fields: StructType) -> Column:
    """A struct column ``(schema_id, error, <fields>)`` decoded from framed
    Avro ``value`` bytes, one Arrow batch at a time."""
    registry = {int(k): v for k, v in registry.items()}
    out_type = StructType([StructField("schema_id", IntegerType()),
                           StructField("error", StringType())] + list(fields.fields))
    names = [f.name for f in fields.fields]

    @F.pandas_udf(out_type)
    def decode(values: pd.Series) -> pd.DataFrame:
        rows = []
        for v in values:
            try:
                sid, rec = decode_framed(None if v is None else bytes(v), registry)
                rows.append({"schema_id": sid, "error": None,
                             **{n: rec.get(n) for n in names}})
            except (AvroDecodeError, UnicodeDecodeError) as exc:
                rows.append({"schema_id": None, "error": str(exc) or type(exc).__name__,
                             **{n: None for n in names}})
        return pd.DataFrame(rows, columns=["schema_id", "error", *names])

    col = F.col(value) if isinstance(value, str) else value
    return decode(col)


def decode_messages(messages: DataFrame, registry: dict[int, dict],
                    fields: StructType) -> DataFrame:
    """Adds the decoded fields, ``schema_id`` and ``error`` to each message."""
    return messages.withColumn("_d", decode_column("value", registry, fields)) \
        .select("*", "_d.*").drop("_d")
