"""Regular-expression matches as character spans, in built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,match:string>"


def find_spans(text: Column, pattern: str, needs: Column | None = None,
               keep: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost, non-overlapping matches of a pattern as ``start``, ``end`` (exclusive) and ``match``.

    Positions count code points. Text between the matches, which ``split`` gives, tells where each begins.
    Where ``needs`` is false the pattern is not tried; ``keep`` says of a match whether it counts.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["match"].alias("match"))
        counted = piece["match"].isNotNull() & (keep(piece["match"]) if keep else F.lit(True))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(counted, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    there = text.rlike(pattern) if needs is None else needs & text.rlike(pattern)
    return F.when(there, F.aggregate(pieces, start, add, lambda s: s["found"])).otherwise(none)


def labelled(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds in one array, by start and then in the order of the kinds."""

    def named(place: int, kind: str) -> Callable[[Column], Column]:
        return lambda span: F.struct(span["start"].alias("start"), F.lit(place).alias("place"), span["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.array_sort(F.concat(*(F.transform(spans, named(place, kind)) for place, (kind, spans) in enumerate(kinds.items()))))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))
