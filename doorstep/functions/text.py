"""Cleaning and normalization of free-text fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    when,
)

# All characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder for a missing reason.
MISSING_REASON = "nan"


def clean_reason(reason: str) -> Column:
    """Clean a failure reason by collapsing repeated spaces, trimming and removing semicolons.

    Semicolons are removed last, so ``"phrase ;"`` keeps its trailing space and matches no known reason.
    """
    text = col(reason)
    collapsed = when(text.contains("  "), regexp_replace(text, " +", " ")).otherwise(
        text
    )
    trimmed = btrim(coalesce(collapsed, lit(MISSING_REASON)), lit(WHITE_SPACE))
    return replace(trimmed, lit(";"))


def normalize_text(text: str) -> Column:
    """Normalize text to Unicode NFC and lowercase it for comparison.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to
    distinct values rather than to every attempt.
    """
    normalize_udf = pandas_udf(
        lambda texts: texts.str.normalize("NFC").str.lower(), "string"
    )
    return normalize_udf(text)


def sql_string(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_strings(texts: Iterable[str]) -> str:
    """Format strings as a Spark SQL array literal."""
    return f"array({', '.join(map(sql_string, texts))})"
