"""Ordered running aggregates that stay balanced when one key is hot.

A running count or maximum over ``Window.partitionBy(key)`` sends every row of
a key to one task.  Here the order is cut into buckets that follow it (time
buckets, or offset ranges), so each bucket is sorted on its own and only a
small per-(key, bucket) table of totals is carried across buckets:

    value(row) = total of the earlier buckets of its key
               + running value within its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import computed_once


def merged(df: DataFrame) -> DataFrame:
    """One side of a join that sorts and merges both, for sides that grow with the input.

    Spark expects decoded records to be hundreds of times smaller than they are. Left to choose, it sends such
    a side whole through the driver to every executor.
    """
    return df.hint("merge")


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp for buckets of ``width_seconds``."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


# Width of the time buckets that cut a key's order.  A bucket is sorted by one
# task, so it bounds how much of a hot key meets in one place; the per-bucket
# totals table grows as buckets narrow.
BUCKET_SECONDS = 900
#: Rows that one task sorts at a time.
PARTITION_ROWS = 500_000


def dealt(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``count`` rows in partitions of about ``PARTITION_ROWS``, rows of equal ``keys`` together.

    Left to choose, adaptive execution makes about as many partitions as there are cores, so what a task
    holds in memory would grow with the input.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // PARTITION_ROWS)), *keys)


def _bucketed(df: DataFrame, keys: list[str], bucket: Column, distinct: bool = False) -> DataFrame:
    """Rows tagged with their bucket, computed once and dealt out by key and bucket.

    The bucket totals and the in-bucket window both read these rows. Spark would otherwise scan and
    decode the logs for each of them, which costs far more than writing the narrow rows. With
    ``distinct`` equal rows (verbatim copies, which share key and bucket) are dropped first.
    """
    rows = computed_once(df.withColumn("_bucket", bucket))
    rows = dealt(rows, [*keys, "_bucket"], rows.count())
    return rows.distinct() if distinct else rows


def running_count(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                  out: str = "count") -> DataFrame:
    """Add ``out``: the 1-based position of each row in its key's order.

    ``bucket`` must not decrease along ``order`` (it is a coarsening of it).
    """
    b = "_bucket"
    with_b = _bucketed(df, keys, bucket)
    totals = with_b.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    before = totals.select(
        *keys, b,
        (F.sum("_n").over(Window.partitionBy(*keys).orderBy(b)) - F.col("_n")).alias("_before"))
    within = with_b.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)))
    return (within.join(merged(before), on=[*keys, b], how="inner")
                  .withColumn(out, (F.col("_before") + F.col("_pos")).cast("long"))
                  .drop(b, "_before", "_pos"))


def running_sums(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                 weights: dict[str, str], inclusive: bool = True, distinct: bool = False) -> DataFrame:
    """Add, for each ``out: weight`` pair, the sum of ``weight`` over the key's rows up to this row.

    With ``inclusive=False`` the row's own weight is left out.  All sums share
    one sort of each bucket.  With ``distinct`` equal rows count once.
    """
    b = "_bucket"
    with_b = _bucketed(df, keys, bucket, distinct)
    totals = with_b.groupBy(*keys, b).agg(*[F.sum(w).alias(f"_n_{o}") for o, w in weights.items()])
    by_key = Window.partitionBy(*keys).orderBy(b)
    before = totals.select(*keys, b, *[
        (F.sum(f"_n_{o}").over(by_key) - F.col(f"_n_{o}")).alias(f"_before_{o}") for o in weights])
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    within = with_b.select("*", *[F.coalesce(F.sum(wc).over(w), F.lit(0)).alias(f"_within_{o}")
                                  for o, wc in weights.items()])
    joined = within.join(merged(before), on=[*keys, b], how="inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_before_{o}") + F.col(f"_within_{o}")).cast("long").alias(o) for o in weights])


def running_sum(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                weight: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the key's rows up to this row."""
    return running_sums(df, keys, order, bucket, {out: weight}, inclusive)


def running_max_before(df: DataFrame, keys: list[str], order_col: str, bucket: Column,
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key (null for the first).

    Rows are ordered by ``order_col`` (unique within a key, such as an offset).
    """
    b = "_bucket"
    with_b = _bucketed(df, keys, bucket)
    totals = with_b.groupBy(*keys, b).agg(F.max(value).alias("_m"))
    before = totals.select(
        *keys, b,
        F.max("_m").over(Window.partitionBy(*keys).orderBy(b)
                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    w = (Window.partitionBy(*keys, b).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    within = with_b.withColumn("_within", F.max(value).over(w))
    return (within.join(merged(before), on=[*keys, b], how="inner")
                  .withColumn(out, F.greatest("_before", "_within"))
                  .drop(b, "_before", "_within"))


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 payload: list[str], out: str = "prev") -> DataFrame:
    """Add ``out``: a struct of ``payload`` from the previous row of the key (null for the first).

    Within a bucket this is ``lag``; the first row of a bucket takes the last
    row of the key's nearest earlier bucket, found from a one-row-per-bucket
    table, so a hot key never sorts in one task.
    """
    b = "_bucket"
    with_b = _bucketed(df, keys, bucket)
    ordered = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in payload])
    lasts = with_b.groupBy(*keys, b).agg(F.max_by(row, ordered).alias("_last"))
    carried = lasts.select(*keys, b, F.lag("_last").over(Window.partitionBy(*keys).orderBy(b)).alias("_carry"))
    within = with_b.withColumn(out, F.lag(row).over(Window.partitionBy(*keys, b).orderBy(*order)))
    return (within.join(merged(carried), on=[*keys, b], how="inner")
                  .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
                  .drop(b, "_carry"))
