"""As-of counts: for each probe row, the weighted number of a key's events before it.

Events and probes are unioned and ordered by (time, side, partition, offset);
a running sum of the event weights, cut into time buckets by
:mod:`keyflow.operators.running`, gives each probe its count.  This replaces a
join of every probe with every earlier event of its key, and keeps a hot key
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.running import BUCKET_SECONDS, merged, running_sums, time_bucket


def counts_before(events: DataFrame, probes: DataFrame, key: str, weights: list[str],
                  event_side: int, bucket_seconds: int = BUCKET_SECONDS,
                  side_before_position: bool = True, distinct: bool = False) -> DataFrame:
    """Add to each probe the sum of each weight over events ordered before it.

    ``events`` holds ``key, ts, partition, offset`` and the weight columns;
    ``probes`` holds ``key, ts, side, partition, offset`` and any payload.  A
    probe's ``side`` against ``event_side`` decides ties on ``ts``: a lower
    side sorts first.  Probes keep all their columns and gain one column per
    weight, named after it.  With ``distinct`` equal event rows and equal
    probe rows (verbatim copies) count once.
    """
    ev = events.select(key, "ts", F.lit(event_side).alias("side"), "partition", "offset",
                       *[F.col(w).cast("long").alias(w) for w in weights],
                       F.lit(False).alias("_probe"))
    probe_cols = [c for c in probes.columns if c not in (key, "ts", "side", "partition", "offset")]
    pr = probes.select(key, "ts", "side", "partition", "offset",
                       *[F.lit(0).cast("long").alias(w) for w in weights],
                       F.lit(True).alias("_probe"),
                       F.struct(*probe_cols).alias("_payload") if probe_cols else F.lit(None).alias("_payload"))
    ev = ev.withColumn("_payload", F.lit(None).cast(pr.schema["_payload"].dataType))
    both = ev.unionByName(pr)
    if side_before_position:
        order = [F.col("ts"), F.col("side"), F.col("partition"), F.col("offset")]
    else:
        order = [F.col("ts"), F.col("partition"), F.col("offset"), F.col("side")]
    bucket = time_bucket(F.col("ts"), bucket_seconds)
    out = running_sums(both, [key], order, bucket, {f"_sum_{w}": w for w in weights}, distinct=distinct)
    result = out.where(F.col("_probe")).select(
        key, "ts", "side", "partition", "offset",
        *([F.col(f"_payload.{c}").alias(c) for c in probe_cols]),
        *[F.col(f"_sum_{w}").alias(w) for w in weights])
    return result


def asof_lookup(stream: DataFrame, changes: DataFrame, key: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Join each stream row to the table value of its key as of the row's time.

    ``changes`` holds ``key, ts, partition, offset, value`` (a null value is a
    delete); ``stream`` holds ``key, ts, partition, offset`` and any payload.
    On equal times the table change comes first.  Stream rows with no live
    table value (none yet, or deleted) give no output, as a lookup join does.
    The latest change is carried across time buckets, so a hot key is spread
    over many tasks.
    """
    payload = [c for c in stream.columns if c not in (key, "ts", "partition", "offset")]
    ch = changes.select(key, "ts", F.lit(0).alias("side"), "partition", "offset",
                        F.struct(F.col("value").alias("v")).alias("_change"),
                        F.lit(None).cast(stream.select(F.struct(*payload)).schema[0].dataType).alias("_payload")
                        if payload else F.lit(None).alias("_payload"))
    st = stream.select(key, "ts", F.lit(1).alias("side"), "partition", "offset",
                       F.lit(None).cast(ch.schema["_change"].dataType).alias("_change"),
                       F.struct(*payload).alias("_payload") if payload else F.lit(None).alias("_payload"))
    both = ch.unionByName(st).withColumn("_b", time_bucket(F.col("ts"), bucket_seconds))
    order = [F.col("ts"), F.col("side"), F.col("partition"), F.col("offset")]
    lasts = (both.where(F.col("_change").isNotNull())
                 .groupBy(key, "_b").agg(F.max_by("_change", F.struct("ts", "partition", "offset")).alias("_last")))
    all_buckets = both.select(key, "_b").distinct()
    carry_all = (all_buckets.join(merged(lasts.select(key, "_b", "_last")), [key, "_b"], "left")
                 .select(key, "_b", F.last("_last", ignorenulls=True).over(
                     Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_carry")))
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_seen", F.last("_change", ignorenulls=True).over(w))
    out = (within.where(F.col("side") == 1).join(merged(carry_all), [key, "_b"], "left")
                 .withColumn("_current", F.coalesce(F.col("_seen"), F.col("_carry"))))
    out = out.where(F.col("_current").isNotNull() & F.col("_current.v").isNotNull())
    return out.select(key, "ts", "partition", "offset",
                      *[F.col(f"_payload.{c}").alias(c) for c in payload],
                      F.col("_current.v").alias("value"))
