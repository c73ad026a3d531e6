"""Tables read from keyed logs: latest record per key, deletes, regrouping with retraction.

A key's records are ordered by offset or, when they lie in several partitions, by
timestamp, then partition, then offset.  The last one is current.  A null value is
a delete marker (tombstone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.asof import counts_before
from keyflow.operators.running import BUCKET_SECONDS, merged, previous_row, time_bucket
from keyflow.session import computed_once


def latest_per_key(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The current record of each key: ``keys``, partition, offset, timestamp and ``payload``.

    One aggregation with a map-side pass keeps the last record by either order, so a hot key is
    reduced before it is shuffled.  Tombstones are kept; callers drop them last.
    """
    row = F.struct("partition", "offset", "timestamp", *payload)
    last = df.groupBy(*keys).agg(
        F.max_by(row, "offset").alias("by_offset"), F.max_by(row, F.struct("timestamp", "partition", "offset")).alias("by_time"),
        (F.min("partition") != F.max("partition")).alias("several"))
    return last.select(*keys, F.when(F.col("several"), F.col("by_time")).otherwise(F.col("by_offset")).alias("r")).select(*keys, "r.*")


def latest_per_partition(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The records that can still become current once more are known: of each key and partition the last by offset and by time."""
    row = F.struct("offset", "timestamp", *payload)
    last = df.groupBy(*keys, "partition").agg(F.max_by(row, "offset").alias("by_offset"), F.max_by(row, F.struct("timestamp", "offset")).alias("by_time"))
    return last.select(*keys, "partition", F.explode(F.array_distinct(F.array("by_offset", "by_time"))).alias("r")).select(*keys, "partition", "r.*")


def with_previous(table_log: DataFrame, payload: list[str], offsets_per_bucket: int = 100_000,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Table updates with ``_prev``, the ``payload`` of the key's previous record in the table's order.

    ``table_log`` holds each record once, with ``key, partition, offset, timestamp``.  The order is cut into
    stretches of offsets or of time, so a hot key is spread over many tasks.
    """
    log = computed_once(table_log)
    several = (log.groupBy("key").agg((F.min("partition") != F.max("partition")).alias("_several"))
                  .where("_several"))
    log = log.join(merged(several), "key", "left")
    # Keys of one partition have one moment, which leaves their order to the offset.
    moment = F.when(F.col("_several"), F.unix_micros("timestamp")).otherwise(F.lit(0))
    bucket = F.when(F.col("_several"), time_bucket(F.col("timestamp"), bucket_seconds)).otherwise(F.floor(F.col("offset") / offsets_per_bucket))
    return previous_row(log.withColumn("_moment", moment), ["key"], ["_moment", "partition", "offset"], bucket, payload, out="_prev").drop("_moment", "_several")


def regroup_deltas(table_log: DataFrame, group: str) -> DataFrame:
    """Signed changes of per-group membership as a keyed table is updated.

    ``table_log`` holds ``key, partition, offset, timestamp``, the new row's ``group``
    column (null when the row has none) and ``deleted`` (true for a tombstone).
    Each record retracts its key's previous row from that row's group (-1) and
    adds the new row to its group (+1).
    """
    updates = with_previous(table_log, [group, "deleted"])
    minus = updates.where(F.col("_prev").isNotNull() & ~F.col("_prev.deleted")
                          & F.col(f"_prev.{group}").isNotNull()).select(
        "partition", "offset", F.col(f"_prev.{group}").alias("grp"), F.lit(-1).alias("delta"))
    plus = updates.where(~F.col("deleted") & F.col(group).isNotNull()).select(
        "partition", "offset", F.col(group).alias("grp"), F.lit(1).alias("delta"))
    return minus.unionByName(plus)


def count_current_by_group(current: DataFrame, group: str) -> DataFrame:
    """Rows of a current table per group (tombstones and null groups count for no one)."""
    live = current.where(F.col("deleted") == F.lit(False)) if "deleted" in current.columns else current
    return (live.where(F.col(group).isNotNull())
                .groupBy(F.col(group).alias("key")).agg(F.count(F.lit(1)).alias("value")))


def latest_nonzero(events: DataFrame) -> DataFrame:
    """Newest value per key by (ts, partition, offset), where a 0 deletes the key."""
    last = events.groupBy("key").agg(F.max_by("v", F.struct("ts", "partition", "offset")).alias("value"))
    return last.where(F.col("value") != 0)


def fold_zero_deletes(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The exact ordered reduce where a first 0 is stored and a later 0 deletes.

    ``events`` holds ``key, ts, partition, offset, v``.  Folding v over a key's
    events from no state: with no state, store v; with a state, 0 removes it
    and any other v replaces it.  After a non-zero v the state is that v, and
    each following 0 toggles between absent and 0, so the result only depends
    on the last non-zero value and the number k of events after it (all
    events when there is none):

    * with a non-zero value: k = 0 gives it, odd k gives nothing, even k gives 0;
    * without: odd k gives 0, even k gives nothing.

    k is an as-of count, so a hot key is counted over many tasks.
    """
    # The per-key totals and the as-of count both read the events.
    ev = computed_once(events.select("key", "ts", "partition", "offset", F.col("v").cast("long").alias("v"),
                                     F.lit(1).alias("one")).distinct())
    order = F.struct("ts", "partition", "offset")
    per_key = ev.groupBy("key").agg(
        F.count(F.lit(1)).alias("total"),
        F.max_by(F.struct("ts", "partition", "offset", "v"), F.when(F.col("v") != 0, order)).alias("last"))
    per_key = per_key.withColumn("last", F.when(F.col("last.v") != 0, F.col("last")))
    with_last = per_key.where(F.col("last").isNotNull()).select(
        "key", "last.ts", "last.partition", "last.offset", F.lit(1).alias("side"), "total",
        F.col("last.v").alias("last_v"))
    upto = counts_before(ev, with_last, "key", ["one"], event_side=0, bucket_seconds=bucket_seconds,
                         side_before_position=False)
    after = upto.select("key", (F.col("total") - F.col("one")).alias("k"), "last_v")
    none = per_key.where(F.col("last").isNull()).select(
        "key", F.col("total").alias("k"), F.lit(None).cast("long").alias("last_v"))
    both = after.unionByName(none)
    has = F.col("last_v").isNotNull()
    value = (F.when(has & (F.col("k") == 0), F.col("last_v"))
              .when(has & (F.col("k") % 2 == 0), F.lit(0))
              .when(~has & (F.col("k") % 2 == 1), F.lit(0)))
    return both.select("key", value.cast("long").alias("value")).where(F.col("value").isNotNull())
