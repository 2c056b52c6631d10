"""Text expressions: whole-token match, query normalization, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters and digits; anything else separates.
TOKEN_SEPARATOR = r"[^A-Za-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: Column | str) -> Column:
    """The tokens of a text, in order, without empty strings."""
    return F.filter(F.split(_col(text), TOKEN_SEPARATOR), lambda t: t != "")


def has_token(text: Column | str, token: str) -> Column:
    """True when ``token`` occurs as a whole token (case-sensitive).

    ``MEMORY`` matches ``(MEMORY_LIMIT_EXCEEDED)`` but not ``MEMORYLESS``.
    Expressed as a regular expression with ASCII alphanumeric boundaries so
    that it stays a single JVM expression.
    """
    if not token or not token.isascii() or not token.isalnum():
        raise ValueError("a token is a non-empty run of ASCII letters and digits")
    return F.coalesce(_col(text).rlike(f"(^|[^A-Za-z0-9]){token}([^A-Za-z0-9]|$)"),
                      F.lit(False))


def fold_case(text: Column | str) -> Column:
    """The text with all forms of a letter made equal, for comparisons that ignore case.

    Lower-casing alone keeps letters apart that share a capital, such as the long and the short s;
    the dotless i stays a letter of its own, and a sigma is the same in every place of a word."""
    capitals = F.translate(F.upper(F.translate(_col(text), "\u0131\u1e9e", "\ue000\u00df")), "\ue000", "\u0131")
    return F.translate(F.lower(capitals), "\u03c2", "\u03c3")


def collapse_whitespace(text: Column | str) -> Column:
    """Runs of white space become one space."""
    return F.regexp_replace(_col(text), r"\s+", " ")


# Query normalization: literals become ``?`` so texts that differ only in
# constants fall together.  The steps run in this order.  Possessive
# quantifiers keep Java's regex engine from recursing once per character on
# long texts.
SINGLE_QUOTED_STRING = r"'(?:[^'\\]++|\\.|'')*+'"
NUMBER_NOT_AFTER_WORD = r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
PLACEHOLDER_LIST = r"\(\s*+\?(?:\s*+,\s*+\?)*+\s*+\)"


def normalize_query_text(query: Column | str) -> Column:
    """Replaces string and number literals by ``?``, literal lists by ``(?..)``,
    and white-space runs by one space, trimming the ends.  Case is kept."""
    q = F.regexp_replace(_col(query), SINGLE_QUOTED_STRING, "?")
    q = F.regexp_replace(q, NUMBER_NOT_AFTER_WORD, "?")
    q = F.regexp_replace(q, PLACEHOLDER_LIST, "(?..)")
    return F.trim(F.regexp_replace(q, r"\s+", " "))
