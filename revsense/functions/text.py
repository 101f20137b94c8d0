"""Column functions for review text: cleaning, tokens and normalised keys.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and work the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsense.config import TOKEN_PATTERN

# White space removed at both ends of a text: spaces, tabs, line breaks,
# vertical tabs and form feeds.
_EDGE_SPACE = " \t\n\r\x0b\f"


def clean_text(c: Column | str) -> Column:
    """Text as a non-null string; null becomes the empty string, nothing else changes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def tokenize_sql(ref: str, pattern: str = TOKEN_PATTERN) -> str:
    """SQL for the token array of a text column.

    The whole text is lower-cased with Java's full Unicode mapping, then every
    maximal run of the pattern is taken left to right.  Null text gives an
    empty array.
    """
    escaped = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"regexp_extract_all(lower(coalesce({ref}, '')), '{escaped}', 0)"


def tokenize(c: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    ref = c if isinstance(c, str) else None
    if ref is None:
        return F.regexp_extract_all(F.lower(clean_text(c)), F.lit(pattern), 0)
    return F.expr(tokenize_sql(f"`{ref}`", pattern))


def trim_edges(c: Column | str) -> Column:
    """Remove white space at both ends, keeping inner white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(_EDGE_SPACE))


def normalized_text(c: Column | str) -> Column:
    """Lower-cased text without surrounding white space; null when empty or null."""
    n = trim_edges(F.lower(F.col(c) if isinstance(c, str) else c))
    return F.when(n != "", n)


def is_blank(c: Column | str) -> Column:
    """True when the text is null or has nothing but white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(trim_edges(c) == "", F.lit(True))
