"""Text functions for word counting.

Words are maximal runs of ASCII letters, digits and underscore in the
lower-cased line; every other character, non-ASCII letters included, separates
words (so ``café`` gives ``caf``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One word: a maximal run of ASCII letters, digits and underscore.
WORD_PATTERN = r"[A-Za-z0-9_]+"


def lowercase(line: Column) -> Column:
    """Lower-case a line with Unicode rules."""
    return F.lower(line)


def words(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """The words of a line, in order, as an array (empty tokens never appear)."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def words_keep_empty(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """Words as a separator split yields them, leading empty token included.

    A line yields one extra empty token first when it is empty, or when it
    starts with a separator and still holds a word; a line of separators only
    yields nothing and trailing separators yield nothing.
    """
    found = words(line, pattern)
    leading_empty = (F.length(line) == 0) | (
        (F.size(found) > 0) & ~F.substring(line, 1, 1).rlike(f"^{pattern}$"))
    return F.when(leading_empty, F.concat(F.array(F.lit("")), found)).otherwise(found)


def line_words(value: Column, keep_empty: bool = False) -> Column:
    """Lower-case a decoded line and split it into words."""
    lowered = lowercase(value)
    return words_keep_empty(lowered) if keep_empty else words(lowered)
