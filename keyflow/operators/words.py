"""Word occurrences and counts over decoded text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import line_words


def occurrences(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
                keep_empty: bool = False, with_pos: bool = False) -> DataFrame:
    """One row per word occurrence: ``word`` (and ``pos``, its 0-based index in the line).

    Lines with a null value yield nothing.  ``keep`` columns ride along.
    """
    keep = keep or []
    src = lines.where(F.col(value).isNotNull())
    tokens = line_words(F.col(value), keep_empty)
    if with_pos:
        return src.select(*keep, F.posexplode(tokens).alias("pos", "word"))
    return src.select(*keep, F.explode(tokens).alias("word"))


def count_words(occ: DataFrame) -> DataFrame:
    """(word, count) over all occurrences; partial counts are combined before the shuffle."""
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_counts(occ: DataFrame, length: str, slide: str | None = None, ts: str = "ts") -> DataFrame:
    """(word, start, end, count) per epoch-aligned window ``[start, end)``.

    With ``slide`` shorter than ``length`` windows overlap (hopping); without it
    they tile the time line (tumbling).
    """
    win = F.window(F.col(ts), length, slide) if slide else F.window(F.col(ts), length)
    return (occ.groupBy(win.alias("window"), "word")
               .agg(F.count(F.lit(1)).alias("count"))
               .select("word", F.col("window.start").alias("start"),
                       F.col("window.end").alias("end"), "count"))
