"""Driver-activity jobs over the task and shift logs.

A task event is an accepted task record with a driver (``user_id``); a shift
event is an accepted shift record whose ``shift.user_id`` is set.  The driver is
that text, compared exactly.  A driver's events are ordered by record time;
on equal times task events come first, then lower partition, then lower
offset.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.shifts import is_active
from keyflow.operators.asof import counts_before
from keyflow.operators.running import BUCKET_SECONDS, dealt, merged
from keyflow.operators.decode import accepted, decode_shifts_flagged, decode_tasks_flagged
from keyflow.schemas import SHIFT_EVENT, TASK
from keyflow.session import computed_once
from keyflow.sources.logs import read_log, records, table_path

TASKS, SHIFTS = "task_log", "shift_log"
RECORD_COLUMNS = ["key", "value", "timestamp"]


def _instant(t: str | _dt.datetime | None) -> Column | None:
    if t is None:
        return None
    if isinstance(t, str):
        return F.to_timestamp(F.lit(t))
    return F.lit(t)


def _records(spark: SparkSession, tables: str, name: str, until=None, dedupe: bool = True) -> DataFrame:
    if dedupe:
        recs = records(spark, table_path(tables, name), RECORD_COLUMNS)
    else:
        recs = read_log(spark, table_path(tables, name)).select("topic", "partition", "offset", *RECORD_COLUMNS)
    bound = _instant(until)
    return recs if bound is None else recs.where(F.col("timestamp") <= bound)


def decoded_tasks(spark: SparkSession, tables: str, until=None, dedupe: bool = True) -> DataFrame:
    """Accepted task rows (partition, offset, ts, key and the seven fields)."""
    recs = _records(spark, tables, TASKS, until, dedupe)
    return accepted(decode_tasks_flagged(recs), TASK.fieldNames())


def decoded_shifts(spark: SparkSession, tables: str, until=None, dedupe: bool = True) -> DataFrame:
    """Accepted shift rows (partition, offset, ts, key and the six outer fields)."""
    recs = _records(spark, tables, SHIFTS, until, dedupe)
    return accepted(decode_shifts_flagged(recs), SHIFT_EVENT.fieldNames())


def task_events(spark: SparkSession, tables: str, until=None, once: bool = True) -> DataFrame:
    """driver, task_id, ts, partition, offset for every task event with a driver.

    Verbatim copies of a record are removed on these narrow columns
    (``once=True``), which shuffles far less than removing them from the raw
    payloads.  Jobs whose result does not change under copies (earliest or
    latest times, distinct ids) pass ``once=False`` and skip that shuffle.
    """
    ev = task_events_of(decoded_tasks(spark, tables, until, dedupe=False))
    return ev.distinct() if once else ev


def task_events_of(tasks: DataFrame) -> DataFrame:
    """The task events among accepted task rows: those with a driver."""
    return (tasks.where(F.col("user_id").isNotNull())
                 .select(F.col("user_id").alias("driver"), "task_id", "ts", "partition", "offset"))


def shift_events(spark: SparkSession, tables: str, until=None, judge_at: Column | None = None,
                 once: bool = True) -> DataFrame:
    """driver, ts, partition, offset, start_shift, end_shift and ``active`` for shift events.

    ``active`` is judged at the record time unless ``judge_at`` gives another
    instant (such as the processing clock).  Copies are handled as in
    :func:`task_events`.
    """
    ev = shift_events_of(decoded_shifts(spark, tables, until, dedupe=False), judge_at)
    return ev.distinct() if once else ev


def shift_events_of(shifts: DataFrame, judge_at: Column | None = None) -> DataFrame:
    """The shift events among accepted shift rows: those with a driver, judged at their own time or ``judge_at``."""
    at = F.col("ts") if judge_at is None else judge_at
    return shifts.where(F.col("shift.user_id").isNotNull()).select(
        F.col("shift.user_id").alias("driver"), "ts", "partition", "offset",
        F.col("shift.start_shift").alias("start_shift"), F.col("shift.end_shift").alias("end_shift"),
        is_active(F.col("shift.start_shift"), F.col("shift.end_shift"), at).alias("active"))


def first_task_times(tasks: DataFrame) -> DataFrame:
    """Earliest time of each (driver, task_id), with weights for the as-of counts.

    ``n`` is 1 for a real task id (it counts towards the distinct tasks) and 0
    for the null task id; ``any`` is 1 for both, marking that the driver had a
    task event by then.  Grouping by (driver, task_id) spreads a hot driver.  The id stands as
    ``offset``, so that tasks first seen at one moment are not taken for copies.
    """
    return (tasks.groupBy("driver", "task_id").agg(F.min("ts").alias("ts"))
                 .select("driver", "ts", F.lit(0).alias("partition"), F.coalesce("task_id", F.lit(0)).alias("offset"),
                         F.when(F.col("task_id").isNotNull(), 1).otherwise(0).alias("n"),
                         F.lit(1).alias("any")))


def last_shift_events(shifts: DataFrame) -> DataFrame:
    """Each driver's last shift event by (ts, partition, offset)."""
    order = F.struct("ts", "partition", "offset")
    last = shifts.groupBy("driver").agg(F.max_by(F.struct(*[c for c in shifts.columns if c != "driver"]),
                                                 order).alias("e"))
    return last.select("driver", "e.*")


def _task_counts_at(tasks: DataFrame, shift_probes: DataFrame, bucket_seconds: int) -> DataFrame:
    probes = shift_probes.withColumn("side", F.lit(1))
    return counts_before(first_task_times(tasks), probes, "driver", ["n", "any"], event_side=0,
                         bucket_seconds=bucket_seconds, distinct=True)


def active_drivers_from(tasks: DataFrame, shifts: DataFrame) -> DataFrame:
    """Drivers whose last valued shift event is active, with the distinct tasks as of it.

    A shift event is valued when its driver had a task event at or before it.
    Valued-ness only grows along a driver's order, so the last valued shift
    event is the last shift event when that one is valued.  Its count is the
    number of distinct task ids first seen at or before it.

    The last shift events have one row per driver, the earliest task times one
    per driver and task. Adaptive execution broadcasts the former when they turn out
    small, and otherwise splits a driver with very many tasks over several joins.
    """
    last = last_shift_events(shifts.select("driver", "ts", "partition", "offset", "active"))
    firsts = first_task_times(tasks).select("driver", F.col("ts").alias("task_ts"), "n", "any")
    joined = firsts.join(last, "driver").where(F.col("task_ts") <= F.col("ts"))
    counted = joined.groupBy("driver", "active").agg(F.sum("n").alias("n"), F.sum("any").alias("any"))
    return (counted.where((F.col("any") > 0) & F.col("active") & (F.col("n") > 0))
                   .select(F.col("driver").alias("key"), F.col("n").cast("long").alias("value")))


def active_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: on-shift drivers with their distinct task count as of their last shift event."""
    return active_drivers_from(task_events(spark, tables, once=False), shift_events(spark, tables, once=False))


def active_drivers_as_of(spark: SparkSession, tables: str, instant: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """The flagship table replayed over the records timestamped at or before ``instant``."""
    return active_drivers_from(task_events(spark, tables, until=instant, once=False),
                               shift_events(spark, tables, until=instant, once=False))


def active_drivers_wall_clock(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship with every shift judged against the processing clock instead of the record time.

    Rows depend on when the job runs: a shift is active when the clock, not
    its event, lies inside it.
    """
    return active_drivers_from(task_events(spark, tables, once=False),
                               shift_events(spark, tables, judge_at=F.current_timestamp(), once=False))


def shift_task_counts(tasks: DataFrame, shifts: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every valued shift event with the distinct tasks of its driver as of it.

    Copies of a shift event are dropped by the as-of count.
    """
    probes = shifts.select("driver", "ts", "partition", "offset", "active")
    counted = _task_counts_at(tasks, probes, bucket_seconds)
    return counted.where(F.col("any") > 0)


def stream_table_asof_join(spark: SparkSession, tables: str) -> DataFrame:
    """Each shift event with its driver's distinct task count as it stood at that moment."""
    c = shift_task_counts(task_events(spark, tables, once=False), shift_events(spark, tables, once=False))
    return c.select("partition", "offset", F.col("driver").alias("key"), "ts", F.col("n").alias("tasks"))


def active_drivers_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Every upsert and delete the flagship table receives, one per valued shift event."""
    c = shift_task_counts(task_events(spark, tables, once=False), shift_events(spark, tables, once=False))
    value = F.when(F.col("active"), F.col("n")).otherwise(F.lit(0))
    return c.select(F.col("driver").alias("key"),
                    F.when(value == 0, F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
                    F.when(value != 0, value).cast("long").alias("value"), "ts", "partition", "offset")


def distinct_tasks_per_driver(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct task ids ever given to each driver."""
    t = task_events(spark, tables, once=False).where(F.col("task_id").isNotNull())
    return t.groupBy(F.col("driver").alias("key")).agg(F.count_distinct("task_id").alias("value"))


def approx_distinct_tasks_per_driver(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct task ids per driver with a fixed-size sketch per driver."""
    t = task_events(spark, tables, once=False).where(F.col("task_id").isNotNull())
    est = F.approx_count_distinct("task_id", rsd)
    return t.groupBy(F.col("driver").alias("key")).agg(F.greatest(est, F.lit(1)).cast("long").alias("value"))


def driver_task_id_sets(spark: SparkSession, tables: str) -> DataFrame:
    """The ascending, duplicate-free task ids of each driver."""
    t = (task_events(spark, tables, once=False).where(F.col("task_id").isNotNull())
         .select("driver", "task_id").distinct())
    return t.groupBy(F.col("driver").alias("key")).agg(
        F.sort_array(F.collect_list("task_id")).alias("task_ids"))


def on_shift_roster_from(shifts: DataFrame) -> DataFrame:
    last = last_shift_events(shifts.select("driver", "ts", "partition", "offset", "active"))
    return last.where(F.col("active")).select(F.col("driver").alias("key"), F.lit(1).cast("long").alias("value"))


def on_shift_roster(spark: SparkSession, tables: str) -> DataFrame:
    """Drivers whose last shift event is active, each with value 1."""
    return on_shift_roster_from(shift_events(spark, tables, once=False))


def on_shift_roster_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """An upsert (active) or a delete (inactive) for every shift event."""
    s = shift_events(spark, tables)
    return s.select("partition", "offset", "ts", F.col("driver").alias("key"),
                    F.when(F.col("active"), "upsert").otherwise("delete").alias("op"),
                    F.when(F.col("active"), F.lit(1)).cast("long").alias("value"))


def on_shift_at_instant(spark: SparkSession, tables: str, instant: str = "2026-03-20T12:00:00Z") -> DataFrame:
    """Drivers on shift at ``instant``, judged from their latest shift event known by then."""
    at = _instant(instant)
    s = shift_events(spark, tables, until=instant, judge_at=at, once=False)
    return on_shift_roster_from(s)


def shift_activity_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Every shift record with whether its shift is active at its own record time."""
    s = decoded_shifts(spark, tables)
    active = F.when(F.col("shift").isNull(), F.lit(False)).otherwise(
        is_active(F.col("shift.start_shift"), F.col("shift.end_shift"), F.col("ts")))
    return s.select("partition", "offset", F.col("shift.user_id").alias("key"), "ts", active.alias("active"))


def latest_shift_states(shifts: DataFrame) -> DataFrame:
    """The last known state of each shift id among accepted shift rows."""
    s = shifts.where(F.col("shift").isNotNull() & (F.col("shift.id") != 0))
    last = s.groupBy(F.col("shift.id").alias("shift_id")).agg(F.max_by(
        F.struct(F.col("shift.user_id").alias("user_id"), F.col("shift.start_shift").alias("start_shift"),
                 F.col("shift.end_shift").alias("end_shift"), "ts"),
        F.struct("ts", "partition", "offset")).alias("e"))
    return last.select("shift_id", "e.*")


def shift_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """The last known state of each shift id."""
    return latest_shift_states(decoded_shifts(spark, tables, dedupe=False))


def _active_shifts(spark: SparkSession, tables: str, once: bool = True) -> DataFrame:
    return (shift_events(spark, tables, once=once).where(F.col("active"))
            .select("driver", "ts", "partition", "offset"))


def pair_counts_from(tasks: DataFrame, active_shifts: DataFrame, within_seconds: int = 3600,
                     splits: int = 4) -> DataFrame:
    """Per driver, the number of (active shift event, task event) pairs at most ``within`` apart.

    Pairs are counted, never formed.  Time is cut into buckets of
    ``within / splits``.  For a shift event in bucket b, every task of the
    buckets b-splits+1 .. b+splits-1 is a partner, and so are the tasks of
    bucket b-splits at or after ``ts - within`` and those of bucket b+splits
    at or before ``ts + within``.  Each shift event therefore sends one probe
    to each of those 2 * splits + 1 buckets, and one sort of each (driver,
    bucket) answers them all: a hot driver costs a sort of buckets a fraction
    of the window wide, not a product.  Verbatim copies share driver and
    bucket and are dropped inside the same partitions.
    """
    window_us = within_seconds * 1_000_000
    if window_us % splits:
        raise ValueError("within_seconds must split into whole microseconds")
    width = window_us // splits
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(within_seconds))
    bucket = F.floor(F.unix_micros("ts") / width)
    tasks, active_shifts = (computed_once(events.select("driver", "ts", "partition", "offset")) for events in (tasks, active_shifts))
    ev = tasks.select("driver", "ts", F.lit(1).alias("side"), "partition", "offset",
                      bucket.alias("_b"), F.lit("task").alias("kind"))
    step, first, last = F.col("step"), F.col("step") == -splits, F.col("step") == splits
    probes = (active_shifts.select("driver", "ts", "partition", "offset", bucket.alias("_sb"),
                                   F.explode(F.sequence(F.lit(-splits), F.lit(splits))).alias("step"))
              .select("driver", F.when(first, F.col("ts") - span).when(last, F.col("ts") + span).otherwise(F.col("ts")).alias("ts"),
                      F.when(last, 2).otherwise(0).alias("side"), "partition", "offset", (F.col("_sb") + step).alias("_b"),
                      F.when(first, "lo").when(last, "hi").otherwise("mid").alias("kind")))
    # Rows that are equal but for the bucket are one event's probes; equal rows are copies.
    rows = dealt(ev.unionByName(probes), ["driver", "_b"], tasks.count() + (2 * splits + 1) * active_shifts.count()).distinct()
    is_task = (F.col("kind") == "task").cast("long")
    part = Window.partitionBy("driver", "_b")
    upto = F.sum(is_task).over(part.orderBy("ts", "side", "partition", "offset")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(is_task).over(part)
    counted = rows.select("driver", "kind", upto.alias("upto"), total.alias("total"))
    partners = (F.when(F.col("kind") == "lo", F.col("total") - F.col("upto"))
                 .when(F.col("kind") == "mid", F.col("total"))
                 .when(F.col("kind") == "hi", F.col("upto")))
    per = (counted.where(F.col("kind") != "task")
                  .groupBy("driver").agg(F.sum(partners).alias("value")))
    return per.where(F.col("value") > 0).select(F.col("driver").alias("key"), F.col("value").cast("long"))


def shift_task_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per driver, the (active shift event, task event) pairs within one hour, bounds included.

    Copies of a record are dropped inside the as-of counting, on the rows it
    shuffles anyway.
    """
    return pair_counts_from(task_events(spark, tables, once=False), _active_shifts(spark, tables, once=False))


def interval_pairs(tasks: DataFrame, active_shifts: DataFrame, within_seconds: int = 3600,
                   splits: int = 4) -> DataFrame:
    """Every (active shift event, task event) pair of a driver at most ``within`` apart.

    The join key is (driver, time bucket ``within / splits`` wide): a task in
    bucket x can only pair with shift events of buckets x-splits .. x+splits,
    so each shift event is sent to those 2 * splits + 1 buckets and the exact
    bound is checked after the join.  A hot driver's rows spread over buckets
    a fraction of the window wide instead of meeting in one task.
    """
    window_us = within_seconds * 1_000_000
    if window_us % splits:
        raise ValueError("within_seconds must split into whole microseconds")
    width = window_us // splits
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(within_seconds))
    own = F.floor(F.unix_micros("ts") / width)
    s = active_shifts.select(
        "driver", F.col("ts").alias("shift_ts"), F.col("partition").alias("shift_partition"),
        F.col("offset").alias("shift_offset"),
        F.explode(F.sequence(own - splits, own + splits)).alias("bucket"))
    t = tasks.select("driver", F.col("ts").alias("task_ts"), F.col("partition").alias("task_partition"),
                     F.col("offset").alias("task_offset"), own.alias("bucket"))
    pairs = s.join(merged(t), on=["driver", "bucket"], how="inner").where(
        F.col("task_ts").between(F.col("shift_ts") - span, F.col("shift_ts") + span))
    return pairs.select(F.col("driver").alias("key"), "shift_partition", "shift_offset",
                        "task_partition", "task_offset", "shift_ts", "task_ts")


def stream_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    """Each active shift event paired with its driver's task events within one hour."""
    return interval_pairs(task_events(spark, tables), _active_shifts(spark, tables))


def shift_hours_per_driver(spark: SparkSession, tables: str) -> DataFrame:
    """Hours each driver spent on shift per UTC day, from the latest known bounds of each shift.

    Shifts with both bounds known (end after start) are cut at day
    boundaries; overlapping pieces of one driver on one day are merged, so an
    hour covered by two shifts counts once.  Each (driver, day) is merged on
    its own, so a driver on shift around the clock is spread over its days.
    """
    state = shift_latest_state(spark, tables).where(
        F.col("user_id").isNotNull() & F.col("start_shift").isNotNull() & F.col("end_shift").isNotNull()
        & (F.col("end_shift") > F.col("start_shift")))
    last_instant = F.col("end_shift") - F.expr("INTERVAL 1 MICROSECOND")
    days = state.select(F.col("user_id").alias("driver"), "start_shift", "end_shift",
                        F.explode(F.sequence(F.to_date("start_shift"), F.to_date(last_instant))).alias("day"))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add(F.col("day"), 1))
    pieces = days.select("driver", "day", F.greatest("start_shift", day_start).alias("s"),
                         F.least("end_shift", day_end).alias("e"))
    w = Window.partitionBy("driver", "day").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (pieces.withColumn("_new", (reach.isNull() | (F.col("s") > reach)).cast("int"))
                     .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    merged = islands.groupBy("driver", "day", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    seconds = F.unix_micros("e") - F.unix_micros("s")
    return (merged.groupBy(F.col("driver").alias("key"), "day")
                  .agg((F.sum(seconds) / F.lit(3_600_000_000)).alias("hours")))
