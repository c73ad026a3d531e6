"""User-supplied logic applied to the logs: a mapper, a filter, a join combiner and a flat mapper.

The functions here are written the way a user of the library writes them:
plain pandas code over Series, handed to the operators in
:mod:`keyflow.operators.udf`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import timedelta
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_text
from keyflow.operators.folds import fold_events
from keyflow.operators.tables import fold_zero_deletes
from keyflow.operators.udf import filter_records, flat_map_lines, join_combine, map_key
from keyflow.plans.drivers import decoded_shifts, decoded_tasks, first_task_times, shift_activity_flags, task_events
from keyflow.operators.asof import counts_before
from keyflow.operators.running import dealt, merged
from keyflow.session import computed_once
from keyflow.sources.logs import records, table_path


def driver_of(user_id: pd.Series) -> pd.Series:
    """User mapper: the driver key of a record, its user id with surrounding spaces removed."""
    return user_id.str.strip()


def on_shift(start: pd.Series, end: pd.Series, ts: pd.Series) -> pd.Series:
    """User predicate: the shift is active at the record time (strict bounds, one bound known)."""
    known = start.notna() | end.notna()
    started = start.isna() | (start < ts)
    still_open = end.isna() | (end > ts)
    return (known & started & still_open).fillna(False)


def gate_count(tasks: pd.Series, active: pd.Series) -> pd.Series:
    """User join combiner: the task count when the shift is active, else 0."""
    return pd.Series(np.where(active.fillna(False).to_numpy(dtype=bool), tasks.to_numpy(), 0), dtype="int64")


def custom_mapper(spark: SparkSession, tables: str) -> DataFrame:
    """Per shift event, the driver's distinct task count as of it, gated by activity, with user functions.

    The mapper re-keys task and shift records by driver, the predicate keeps
    shift events on shift, and the combiner joins each kept shift event with
    its as-of task count.
    """
    # Copies of a record are dropped on narrow rows; an earliest task time is the same with them.
    t = decoded_tasks(spark, tables, dedupe=False).where(F.col("user_id").isNotNull())
    t = map_key(t, driver_of, ["user_id"], "string", out="driver").select("driver", "task_id", "ts")
    s = decoded_shifts(spark, tables, dedupe=False).where(F.col("shift.user_id").isNotNull()).select(
        F.col("shift.user_id").alias("user_id"), "ts", "partition", "offset",
        F.col("shift.start_shift").alias("start_shift"), F.col("shift.end_shift").alias("end_shift"))
    s = map_key(s, driver_of, ["user_id"], "string", out="driver")
    kept = computed_once(filter_records(s, on_shift, ["start_shift", "end_shift", "ts"]).select(
        "driver", "ts", "partition", "offset", F.lit(True).alias("active")))
    counts = counts_before(first_task_times(t), kept.select("driver", "ts", F.lit(1).alias("side"),
                                                            "partition", "offset"),
                           "driver", ["n", "any"], event_side=0, distinct=True).where(F.col("any") > 0)
    event = ["driver", "partition", "offset"]
    flags = dealt(kept.select(*event, "active"), event, kept.count()).distinct()
    joined = join_combine(counts.select(*event, F.col("n").alias("tasks")), merged(flags), event, gate_count, ["tasks", "active"], "long")
    return joined.select("partition", "offset", F.col("driver").alias("key"), "value")


def split_like_java(line: str | None) -> Iterator[tuple[int, str]]:
    """User flat mapper: lower-case and split on runs of non-word ASCII characters.

    Like Java's ``String.split``, a leading empty token is kept and trailing
    empty tokens are dropped; an empty line gives one empty token.
    """
    if line == "":
        yield 0, ""
    lower, at = (line or "").lower(), 0
    for pos, separator in enumerate(re.finditer(r"[^A-Za-z0-9_]+|\Z", lower)):
        # Only the first token can be empty, and it counts if another follows.
        if separator.start() > at or (pos == 0 and re.search(r"[A-Za-z0-9_]", lower)):
            yield pos, lower[at:separator.start()]
        at = separator.end()


def custom_flat_mapper(spark: SparkSession, tables: str) -> DataFrame:
    """Every token a user splitter emits for each text line, under the line's key."""
    r = records(spark, table_path(tables, "line_log"), ["key", "value"])
    lines = r.select("partition", "offset", utf8_text(F.col("key")).alias("key"),
                     utf8_text(F.col("value")).alias("line")).where(F.col("line").isNotNull())
    return flat_map_lines(lines, split_like_java, "line", "pos int, token string").drop("line")


def roster_state(state: int | None, event: Any) -> int | None:
    """User reducer: the first flag is stored whatever it is; later a 0 removes the driver and a 1 puts it back."""
    return event.v if state is None or event.v else None


def custom_keyed_fold(spark: SparkSession, tables: str, step: Callable[[Any, Any], Any] | None = None,
                      initial: Callable[[], Any] = lambda: None) -> DataFrame:
    """Each driver's shift activity flags (``event.v``, 1 or 0) folded in order by the caller's function.

    Without a function the roster's own reducer is used, ``roster_state``. What it leaves follows from a driver's last 1 and the
    number of flags after it, which are counted without passing a driver's events through one task.
    """
    flags = shift_activity_flags(spark, tables).where(F.col("key").isNotNull()).withColumn("v", F.col("active").cast("long"))
    if step is None:
        return fold_zero_deletes(flags)
    return fold_events(flags, "key", ["ts", "partition", "offset"], step, "value bigint", initial)


def driver_task_digests(spark: SparkSession, tables: str, at_most_every: timedelta = timedelta(hours=1),
                        step: Callable[[Any, Any], Any] | None = None, initial: Callable[[], Any] = lambda: None, output: str = "value bigint") -> DataFrame:
    """Each driver's task updates grouped into digests, so that a driver is notified at most once an hour.

    A digest opens with the first event that comes an hour or more after the one before it opened. With a ``step`` of the caller's, each driver's events
    (``task_id``, ``ts``, ``partition``, ``offset``) are folded from ``initial()`` by it instead, into the columns of ``output``.
    """
    events, order = task_events(spark, tables).withColumnRenamed("driver", "key"), ["ts", "partition", "offset"]
    if step is not None:
        return fold_events(events, "key", order, step, output, initial, result=lambda state: state if isinstance(state, tuple) else (state,))

    def add(digest: tuple | None, event: Any) -> tuple:
        start, _, updates, tasks = digest or (event.ts, None, 0, set())
        tasks.add(event.task_id)
        return start, event.ts, updates + 1, tasks

    return fold_events(events, "key", order, add, "start timestamp, end timestamp, updates bigint, tasks bigint",
                       closes=lambda digest, event: event.ts - digest[0] >= at_most_every, result=lambda d: (*d[:3], len(d[3] - {None})))
