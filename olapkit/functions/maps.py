"""Map values written as text, such as ``{'max_threads':'8','log_comment':'x'}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Single-quoted keys and values; a backslash escapes the next character.
MAP_TEXT_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                    "allowUnquotedControlChars": "true"}


def parse_map_text(text: Column | str) -> Column:
    """Map text to ``map<string,string>``; NULL when it is not map text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, "map<string,string>", MAP_TEXT_OPTIONS)


def explode_map_text(df: DataFrame, text_col: str, keys: list[str],
                     key: str | None = None) -> DataFrame:
    """One row per (keys..., setting) pair in the map text, value unescaped;
    only pairs whose setting equals ``key`` when given.  Repeated rows give
    one row."""
    pairs = df.select(*keys, F.explode(parse_map_text(text_col)).alias("setting", "value"))
    if key is not None:
        pairs = pairs.where(F.col("setting") == key)
    return pairs.dropDuplicates([*keys, "setting"])
