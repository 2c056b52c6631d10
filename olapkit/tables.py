"""Typed tables: declared schemas, creation, inserts with defaults and checks.

A :class:`TableSpec` carries what the jobs need to know about a table: its
schema, sort key, partition columns and value ranges for columns narrower
than their Spark type (unsigned integers).  Tables are plain Parquet at a
location; catalog tables are external, so dropping one never deletes data.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class TableSpec:
    name: str
    schema: T.StructType
    sort_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)

    @staticmethod
    def from_ddl(name: str, ddl: str, **kw) -> "TableSpec":
        return TableSpec(name, _parse_simple_ddl(ddl), **kw)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Spark type names accepted by TableSpec.from_ddl, mapped to types.
_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "smallint": T.ShortType(), "tinyint": T.ByteType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _parse_simple_ddl(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split()
        if type_name not in _SIMPLE_TYPES:
            raise ValueError(f"{type_name}: build a StructType for this column type")
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


def type_default(data_type: T.DataType) -> Column:
    """The value an omitted column takes: 0, '', false, the epoch, empty array or map."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.DecimalType):
        return F.lit(Decimal(0)).cast(data_type)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.FloatType, T.DoubleType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(data_type, T.TimestampType):
        return F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    if isinstance(data_type, T.ArrayType):
        return F.array().cast(data_type)
    if isinstance(data_type, T.MapType):
        return F.create_map().cast(data_type)
    if isinstance(data_type, T.BinaryType):
        return F.lit(b"")
    raise TypeError(f"no default for {data_type}")


def with_defaults(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows naming only some columns, completed with type defaults (a NULL in
    a named column also takes the default, the columns being non-nullable)."""
    present = set(rows.columns)
    return rows.select(*[
        (F.coalesce(F.col(f.name).cast(f.dataType), type_default(f.dataType))
         if f.name in present else type_default(f.dataType)).alias(f.name)
        for f in schema.fields])


def insert_rows(rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Appends rows to the table at ``path``; omitted columns take defaults.
    Existing files are not rewritten."""
    out = with_defaults(rows, spec.schema)
    if spec.sort_key:
        out = out.sortWithinPartitions(*spec.sort_key)
    out.write.mode("append").partitionBy(*spec.partition_by).parquet(path)


def checked_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Matches ``df``'s columns to the table's by position and casts each;
    adds ``_reason``, NULL for rows that fit the table's types and ranges."""
    if len(df.columns) != len(spec.schema.fields):
        raise ValueError(f"{len(df.columns)} values for {len(spec.schema.fields)} columns")
    src = df.toDF(*[f"_src{i}" for i in range(len(df.columns))])
    casts, reasons = [], []
    for i, f in enumerate(spec.schema.fields):
        raw = F.col(f"_src{i}")
        cast = raw.try_cast(f.dataType)
        casts.append(cast.alias(f.name))
        reasons.append(F.when(raw.isNotNull() & cast.isNull(),
                              F.lit(f"{f.name}: value does not fit {f.dataType.simpleString()}")))
        if f.name in spec.ranges:
            lo, hi = spec.ranges[f.name]
            reasons.append(F.when(raw.isNotNull() & ~raw.between(lo, hi),
                                  F.concat(F.lit(f"{f.name}: "), raw.cast("string"),
                                           F.lit(f" outside {lo}..{hi}"))))
    reason = F.concat_ws("; ", *reasons)
    return src.select(*casts, F.when(reason != "", reason).alias("_reason"))


def checked_insert(df: DataFrame, spec: TableSpec, path: str, reject_path: str) -> DataFrame:
    """Insert by position with casts and range checks.  Rows that do not fit
    are never wrapped or clamped; they go to ``reject_path`` with a reason.
    Returns the accepted rows as stored."""
    checked = checked_rows(df, spec).persist()
    try:
        good = checked.where(F.col("_reason").isNull()).drop("_reason")
        if spec.sort_key:
            good = good.sortWithinPartitions(*spec.sort_key)
        good.write.mode("append").partitionBy(*spec.partition_by).parquet(path)
        (checked.where(F.col("_reason").isNotNull())
         .select(F.to_json(F.struct(*spec.columns)).alias("row"), F.col("_reason").alias("reason"))
         .write.mode("append").parquet(reject_path))
    finally:
        checked.unpersist()
    return df.sparkSession.read.schema(spec.schema).parquet(path)


def _fresh_location(root: str) -> str:
    return f"{root.rstrip('/')}/gen={time.time_ns()}-{uuid.uuid4().hex[:8]}"


def create_table(spark: SparkSession, database: str, spec: TableSpec, root: str,
                 mode: str = "if_not_exists") -> DataFrame:
    """Creates a typed external table in ``database``.

    ``if_not_exists`` leaves an existing table untouched, rows included;
    ``or_replace`` points the name at a new, empty location (the old data is
    left where it was).  Returns the table's rows.
    """
    if mode not in ("if_not_exists", "or_replace"):
        raise ValueError("mode is 'if_not_exists' or 'or_replace'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{spec.name}`"
    exists = spark.catalog.tableExists(f"{database}.{spec.name}")
    if exists and mode == "if_not_exists":
        spark.catalog.refreshTable(full)
        return spark.table(full)
    if exists:
        spark.sql(f"DROP TABLE {full}")
    location = _fresh_location(root)
    spark.createDataFrame([], spec.schema).write.mode("append").parquet(location)
    props = f"TBLPROPERTIES ('sort_key' = '{','.join(spec.sort_key)}')" if spec.sort_key else ""
    spark.sql(f"CREATE TABLE {full} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in spec.schema.fields)}) "
              f"USING parquet LOCATION '{location}' {props}")
    return spark.table(full)


def clone_spec(name: str, model: DataFrame, sort_key: Sequence[str] = ()) -> TableSpec:
    """A table spec with the same column names, order and types as ``model``."""
    return TableSpec(name, model.schema, tuple(sort_key))


def write_external_table(spark: SparkSession, df: DataFrame, database: str, name: str,
                         location: str) -> DataFrame:
    """Stores ``df`` at ``location`` (a local folder or object-store URI) as
    an external table registered under ``database.name``; returns it read
    back through the name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    df.write.mode("append").parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(full)
