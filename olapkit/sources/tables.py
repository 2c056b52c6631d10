"""Readers for stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from olapkit.session import table_path
from olapkit.sources import schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema.

    Column names are matched by name; a stored column whose physical type does
    not match the declared one fails the scan instead of being coerced.
    Filters and projections applied later are pushed into the scan.
    """
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), schema or schemas.TABLES[name])


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored rows exactly as written: no merging, no dropping, repeats kept.

    The files' own columns are compared with the declared ones first: Spark would widen a number
    and fill a missing column with nulls.  Either is an error here, as are files that differ."""
    stored = {f.name: f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema}
    wrong = [f"{f.name} is {stored[f.name].simpleString() if f.name in stored else 'missing'}, "
             f"not {f.dataType.simpleString()}" for f in schema if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"stored columns do not match the declared schema: {'; '.join(wrong)}")
    return read_parquet(spark, path, schema)
