"""Shared inputs and parameters of the log reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from olapkit.operators.aggregates import distinct_rows
from olapkit.session import use_utc
from olapkit.sources.tables import read_table

# End of the span covered by the stored logs; reports look back from here.
DEFAULT_AS_OF = datetime(2026, 10, 15, 0, 0, 0, tzinfo=timezone.utc)
# Copies of one query-log event share these columns.
EVENT_KEY = ["query_id", "type"]
# Types of the row written when a query ends, successfully or not.
END_TYPES = ["QueryFinish", "ExceptionBeforeStart", "ExceptionWhileProcessing"]


def ts(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc)).cast("timestamp")


def day(value: date) -> Column:
    return F.lit(value).cast("date")


def as_utc(value: datetime | str | None) -> datetime:
    """Parameters may be given as aware datetimes or ``YYYY-MM-DD HH:MM:SS`` UTC text."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def hours_before(as_of: datetime, hours: float) -> datetime:
    return as_of - timedelta(hours=hours)


def events(query_log: DataFrame, columns: list[str]) -> DataFrame:
    """Query-log events, one per (query_id, type), carrying only ``columns``."""
    return distinct_rows(query_log, EVENT_KEY, columns)


def read_log(spark: SparkSession, data_dir: str, name: str = "query_log") -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)
