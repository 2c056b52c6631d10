"""Dictionaries: keyed lookups with declared defaults, and their refresh.

A dictionary is built from a source table, made unique per key (the last
source row wins), and probed with a join.  Its size is not assumed: the
lookup is an ordinary equi-join, which adaptive execution turns into a
broadcast only when the built dictionary is measured small.
"""

from __future__ import annotations

import random
import time
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from olapkit.operators.merge import replacing_final


def build_dictionary(source: DataFrame, key: str, attributes: list[str],
                     order: str | None = None) -> DataFrame:
    """The source made unique per key: of repeated keys the row with the greatest
    ``order`` wins, or without that the last one in the order of the source."""
    if order is None:
        source, order = source.withColumn("_row", F.monotonically_increasing_id()), "_row"
    return replacing_final(source.select(key, *attributes, order), key, order,
                           columns=[key, *attributes])


def dict_join(probe: DataFrame, dictionary: DataFrame, probe_key: str, dict_key: str
              ) -> DataFrame:
    """Inner join: probe rows whose key is missing from the dictionary drop out."""
    return probe.join(dictionary.withColumnRenamed(dict_key, probe_key), probe_key, "inner")


def dict_get(probe: DataFrame, dictionary: DataFrame, probe_key: str, dict_key: str,
             defaults: dict[str, object]) -> DataFrame:
    """Looks up attributes for every probe row; a missing or NULL key gives
    the declared default.  Dictionary attributes are not nullable: a NULL
    source value was loaded as the default too.  The probe's row count is
    unchanged."""
    d = dictionary.select(F.col(dict_key).alias("_k"), *defaults.keys(),
                          F.lit(True).alias("_hit"))
    joined = probe.join(d, probe[probe_key] == d["_k"], "left")
    return joined.select(*probe.columns, *[
        F.coalesce(F.when(F.col("_hit"), F.col(a)), F.lit(v)).alias(a)
        for a, v in defaults.items()])


@dataclass
class RefreshingDictionary:
    """A dictionary reloaded from its source when older than its lifetime.

    The lifetime is drawn uniformly between ``min_seconds`` and
    ``max_seconds`` at every load, so replicas do not all reload at once.
    The loaded copy is persisted on the executors and released on reload.
    """

    load: Callable[[], DataFrame]
    min_seconds: float = 1.0
    max_seconds: float = 10.0
    _df: DataFrame | None = field(default=None, repr=False)
    _loaded_at: float = 0.0
    _lifetime: float = 0.0
    loads: int = 0

    def get(self, now: float | None = None) -> DataFrame:
        now = time.monotonic() if now is None else now
        if self._df is None or now - self._loaded_at >= self._lifetime:
            if self._df is not None:
                self._df.unpersist()
            self._df = self.load().persist()
            self._df.count()
            self._loaded_at = time.monotonic()
            self._lifetime = random.uniform(self.min_seconds, self.max_seconds)
            self.loads += 1
        return self._df
