"""Time expressions: fixed-width buckets, partition keys and lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    epoch = F.unix_micros(_col(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(epoch - F.pmod(epoch, F.lit(width)))


def to_yyyymm(ts: Column | str) -> Column:
    """Year-month number such as 202410, used as a monthly partition key."""
    c = _col(ts)
    return (F.year(c) * 100 + F.month(c)).cast("int")


# Formats tried in order by the lenient date-time parser.
BEST_EFFORT_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MMM/yyyy:HH:mm:ss Z",
]
# Month-first forms read by the US variant.
US_FORMATS = ["MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy HH:mm", "MM/dd/yyyy"]


def parse_datetime_best_effort(text: Column | str, month_first: bool = True) -> Column:
    """Parses mixed date-time spellings; NULL when none fits.

    With ``month_first`` a slash date reads as month/day/year.
    """
    t = F.trim(_col(text))
    formats = BEST_EFFORT_FORMATS + (US_FORMATS if month_first else [])
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])
