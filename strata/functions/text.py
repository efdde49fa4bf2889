"""Text expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: every Unicode White_Space character plus the separators
# U+001C..U+001F, which Python's str.strip also removes. The byte-order mark and the
# zero-width space are not white space.
_WS = r"[\s\x{1C}-\x{1F}]"
OUTER_WHITESPACE = rf"(?U)^{_WS}+|{_WS}+\z"


def strip_outer_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_WHITESPACE, "")


def normalize_text(text: Column) -> Column:
    """Strip outer white space, then turn every LF into one space."""
    return F.translate(strip_outer_whitespace(text), "\n", " ")


def characters(text: Column) -> Column:
    """The text's code points as an array of one-character strings (empty for '')."""
    return F.filter(F.split(text, ""), lambda c: c != F.lit(""))


def line_count(text: Column) -> Column:
    """Lines of LF-separated text: 0 for '', and a final LF does not start a new line."""
    pieces = F.size(F.split(text, "\n")).cast("long")
    return (F.when(text == F.lit(""), F.lit(0).cast("long"))
            .otherwise(pieces - F.when(text.endswith("\n"), F.lit(1)).otherwise(F.lit(0))))
