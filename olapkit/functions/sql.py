"""The column helpers as SQL functions, for users who write Spark SQL.

``register_sql_functions(spark)`` defines session-scoped SQL functions with
the same results as the Column versions; they are SQL expressions, so they
stay inside generated code like any built-in.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from olapkit.functions.formatting import QUANTITY_SUFFIXES, SIZE_UNITS
from olapkit.functions.text import (NUMBER_NOT_AFTER_WORD, PLACEHOLDER_LIST,
                                    SINGLE_QUOTED_STRING)
from olapkit.functions.logs import ACCESS_LINE, ACCESS_TIME, FIELD_SEP


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _scaled_sql(name: str, base: int, labels: list[str], sep: str) -> str:
    v = "CAST(v AS DECIMAL(38,8))"
    k = "CASE " + " ".join(f"WHEN {v} >= {base ** i} THEN {i}"
                           for i in range(len(labels) - 1, 0, -1)) + " ELSE 0 END"
    units = "array(" + ", ".join(_quote(x) for x in labels) + ")"
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(v DOUBLE) RETURNS STRING RETURN "
            f"CASE WHEN v IS NULL THEN NULL ELSE concat(CAST(CAST(round({v} / "
            f"CAST(pow({base}, {k}) AS DECIMAL(38,0)), 2) AS DECIMAL(38,2)) AS STRING), "
            f"{_quote(sep)}, element_at({units}, {k} + 1)) END")


def sql_function_statements() -> list[str]:
    fields = FIELD_SEP.join(f"${i}" for i in range(1, 10))
    return [
        _scaled_sql("readable_size", 1024, SIZE_UNITS, " "),
        _scaled_sql("readable_quantity", 1000, QUANTITY_SUFFIXES, ""),
        "CREATE OR REPLACE TEMPORARY FUNCTION has_token(s STRING, token STRING) "
        "RETURNS BOOLEAN RETURN coalesce(s RLIKE concat('(^|[^A-Za-z0-9])', token, "
        "'([^A-Za-z0-9]|$)'), false)",
        "CREATE OR REPLACE TEMPORARY FUNCTION normalized_query(q STRING) RETURNS STRING RETURN "
        f"trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(q, "
        f"{_quote(SINGLE_QUOTED_STRING)}, '?'), {_quote(NUMBER_NOT_AFTER_WORD)}, '?'), "
        f"{_quote(PLACEHOLDER_LIST)}, '(?..)'), '\\\\s+', ' '))",
        "CREATE OR REPLACE TEMPORARY FUNCTION parse_log_line(line STRING) "
        "RETURNS ARRAY<STRING> RETURN CASE WHEN line RLIKE " + _quote(ACCESS_LINE) +
        f" AND NOT contains(line, {_quote(FIELD_SEP)}) THEN split(regexp_replace(line, "
        f"{_quote(ACCESS_LINE)}, {_quote(fields)}), {_quote(FIELD_SEP)}) END",
        "CREATE OR REPLACE TEMPORARY FUNCTION log_fields(line STRING) RETURNS TABLE(ip STRING, date TIMESTAMP, "
        "method STRING, url STRING, protocol STRING, status INT, size STRING, referer STRING, agent STRING) RETURN "
        f"SELECT f[0], try_to_timestamp(f[1], {_quote(ACCESS_TIME)}), f[2], f[3], f[4], try_cast(f[5] AS INT), "
        "f[6], f[7], f[8] FROM (SELECT array("
        + ", ".join(f"regexp_extract(line, {_quote(ACCESS_LINE)}, {i})" for i in range(1, 10))
        + f") AS f WHERE line RLIKE {_quote(ACCESS_LINE)})",
    ]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Defines readable_size, readable_quantity, has_token, normalized_query
    and parse_log_line (ip, time, method, url, protocol, status, size,
    referer, agent) for this session; returns their names.

    ``log_fields`` is a table function, called through a lateral join:
    ``SELECT f.* FROM lines, LATERAL log_fields(lines.line) AS f``.  It gives a
    line's fields as columns, and no row for a line of another format."""
    for statement in sql_function_statements():
        spark.sql(statement)
    return ["readable_size", "readable_quantity", "has_token", "normalized_query",
            "parse_log_line", "log_fields"]
