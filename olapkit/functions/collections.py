"""Array and map access with the server's defaults instead of NULLs or errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_value(m: Column | str, key: str, default=0) -> Column:
    """``m[key]``; a missing key or a NULL map gives ``default``."""
    return F.coalesce(F.try_element_at(_col(m), F.lit(key)), F.lit(default))


def array_at(arr: Column | str, index: Column | int, default=None) -> Column:
    """1-based array subscript; negative counts from the end.

    Index 0 and indexes past either end give ``default`` instead of an error.
    """
    arr = _col(arr)
    idx = F.lit(index) if isinstance(index, int) else index
    got = F.when(idx != 0, F.try_element_at(arr, idx))
    return got if default is None else F.coalesce(got, F.lit(default))


def lookup_parallel_arrays(names: Column | str, values: Column | str, key: str,
                           default=0) -> Column:
    """``values[indexOf(names, key)]`` over parallel name and value arrays."""
    pos = F.array_position(_col(names), F.lit(key))
    return F.coalesce(F.when(pos > 0, F.try_element_at(_col(values), pos.cast("int"))),
                      F.lit(default))


def recode(value: Column | str, mapping: dict) -> Column:
    """Maps codes to labels; values without a label pass through unchanged."""
    value = _col(value)
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, value), value)
