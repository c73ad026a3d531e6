"""Intervals of time against instants: which intervals cover an instant, and how many do.

An interval covers the instants strictly between its start and end. A null start lies before all instants and a null end after
all; an interval with neither, or one that does not end after its start, covers none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.running import BUCKET_SECONDS, merged, running_sums, time_bucket

#: Each level of segments is so many times as wide as the one below, and the widest bounds what a hot key brings together.
FAN_OUT, LEVELS = 4, 4
LONG_AGO = "TIMESTAMP '0001-01-01 00:00:00'"


def covers_any(start: Column, end: Column) -> Column:
    """Whether an interval can cover any instant."""
    return F.coalesce(start < end, start.isNotNull() | end.isNotNull())


def _named(level: int) -> Callable[[Column], Column]:
    return lambda segment: F.struct(F.lit(level).alias("level"), segment.alias("segment"))


def _segments(first: Column, last: Column) -> Column:
    """The fewest segments (``level``, ``segment``) that make up the buckets from ``first`` to ``last``."""
    parts = []
    for level in range(LEVELS):
        width, wider = FAN_OUT ** level, FAN_OUT ** (level + 1)
        # Whole segments of this level, and those of them that lie in whole segments of the next.
        begin, end = F.ceil(first / width), F.floor((last + 1) / width)
        inner_begin, inner_end = F.ceil(first / wider) * FAN_OUT, F.floor((last + 1) / wider) * FAN_OUT
        if level == LEVELS - 1:
            inner_begin = inner_end = end
        left_end, right_begin = F.least(inner_begin, end), F.greatest(inner_begin, inner_end, begin)
        for a, b in ((begin, left_end), (right_begin, end)):
            numbers = F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
            parts.append(F.transform(numbers, _named(level)))
    return F.concat(*parts)


def covering(instants: DataFrame, intervals: DataFrame, key: str, ts: str = "ts", start: str = "start", end: str = "end",
             bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every instant joined with the intervals of its key that cover it.

    Time is cut into buckets, and buckets into wider and wider segments. An interval is stored under the few
    segments that make it up. An instant lies in one segment of each level, so equality joins find its intervals, and neither a long interval nor
    a hot key has to meet all instants in one place. Open intervals reach as far as the instants do.
    """
    span = instants.agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    known = intervals.where(covers_any(F.col(start), F.col(end)))
    begin = F.greatest(time_bucket(F.coalesce(start, first), bucket_seconds), time_bucket(first, bucket_seconds))
    until = F.least(time_bucket(F.coalesce(end, last), bucket_seconds), time_bucket(last, bucket_seconds))
    reach = known.withColumns({"_begin": begin, "_until": until}).where("_begin <= _until")
    stored = reach.withColumn("_s", F.explode(_segments(F.col("_begin"), F.col("_until")))).drop("_begin", "_until")
    stored = stored.select("*", F.col("_s.level").alias("_level"), F.col("_s.segment").alias("_segment")).drop("_s")
    bucket = time_bucket(F.col(ts), bucket_seconds)
    levels = F.array(*(F.struct(F.lit(level).alias("_level"), F.floor(bucket / FAN_OUT ** level).alias("_segment")) for level in range(LEVELS)))
    probes = instants.select("*", F.inline(levels))
    covered = (F.col(start).isNull() | (F.col(start) < F.col(ts))) & (F.col(end).isNull() | (F.col(end) > F.col(ts)))
    return probes.join(merged(stored), [key, "_level", "_segment"]).where(covered).drop("_level", "_segment")


def depth_changes(intervals: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """How many intervals of a key begin (``side`` 2) less those that end (``side`` 0) at each instant ``ts``, as ``change``."""
    known = intervals.where(covers_any(F.col(start), F.col(end)))
    ends = F.array(F.struct(F.coalesce(F.col(start), F.expr(LONG_AGO)).alias("ts"), F.lit(2).alias("side"), F.lit(1).alias("change")),
                   F.struct(F.col(end).alias("ts"), F.lit(0).alias("side"), F.lit(-1).alias("change")))
    return known.select(key, F.inline(ends)).where("ts is not null").groupBy(key, "ts", "side").agg(F.sum("change").alias("change"))


def coverage_depth(instants: DataFrame, intervals: DataFrame, key: str, ts: str = "ts", start: str = "start", end: str = "end",
                   out: str = "depth", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each distinct instant row with the number of intervals of its key that cover it.

    The number is a running sum of interval starts and ends, so no instant is joined with any interval.
    """
    payload = [c for c in instants.columns if c not in (key, ts)]
    probes = instants.select(key, F.col(ts).alias("ts"), F.lit(1).alias("side"), F.lit(0).cast("long").alias("change"), F.struct(*payload).alias("_payload"))
    both = depth_changes(intervals, key, start, end).unionByName(probes, allowMissingColumns=True)
    # An interval's end comes before the instants equal to it and its start after them: neither covers them.
    summed = running_sums(both, [key], [F.col("ts"), F.col("side")], time_bucket(F.col("ts"), bucket_seconds), {out: "change"}, distinct=True)
    return summed.where("side = 1").select(key, F.col("ts").alias(ts), "_payload.*", out)
