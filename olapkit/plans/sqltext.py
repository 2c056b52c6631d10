"""SQL text fragments for the reference SQL kept beside the reports.

The reports are DataFrame code; each also has a plain SQL statement of what
it computes (DuckDB dialect, over the stored tables as views of the same
names), used by the tests as an independent second implementation.  These
helpers spell the shared pieces once.
"""

from __future__ import annotations

# The as-of instant of the stored logs, as a SQL literal.
AS_OF = "TIMESTAMPTZ '2026-10-15 00:00:00+00'"


def readable_size_sql(expr: str, base: int = 1024,
                      units: tuple[str, ...] = (" B", " KiB", " MiB", " GiB", " TiB")) -> str:
    """``expr`` as text: ``v / base^k`` with two decimals rounded half up."""
    v = f"CAST(({expr}) AS DOUBLE)"
    k = "CASE " + " ".join(f"WHEN {v} >= {float(base) ** i} THEN {i}"
                           for i in range(len(units) - 1, 0, -1)) + " ELSE 0 END"
    d = f"POWER({base}, {k})"
    cents = f"CAST(FLOOR(({expr}) * 100.0 / {d} + 0.5) AS HUGEINT)"
    num = (f"CAST({cents} // 100 AS VARCHAR) || '.' || "
           f"LPAD(CAST({cents} % 100 AS VARCHAR), 2, '0')")
    unit = "[" + ", ".join(f"'{u}'" for u in units) + f"][{k} + 1]"
    return f"(CASE WHEN ({expr}) IS NULL THEN NULL ELSE {num} || {unit} END)"


def readable_quantity_sql(expr: str) -> str:
    return readable_size_sql(expr, 1000, ("", " thousand", " million", " billion", " trillion"))


def event_once(where: str = "TRUE", table: str = "query_log") -> str:
    """Query-log rows passing ``where``, one per (query_id, type)."""
    return (f"(SELECT * FROM {table} WHERE {where} "
            f"QUALIFY ROW_NUMBER() OVER (PARTITION BY query_id, type) = 1)")


def profile_event(key: str) -> str:
    return f"COALESCE(ProfileEvents['{key}'], 0)"


def interpolated_sql(column: str, tenths: int) -> str:
    """The quantile ``tenths / 10`` between order statistics, with one division at the end."""
    values, at = f"list_sort(list({column}))", f"({tenths} * (COUNT({column}) - 1))"
    return (f"(({values}[{at} // 10 + 1] * (10 - {at} % 10)"
            f" + COALESCE({values}[{at} // 10 + 2], 0) * ({at} % 10)) / 10)")
