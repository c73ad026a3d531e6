"""Shifts as intervals: what drivers did during them, outside them, and how many were on shift each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.intervals import coverage_depth, covering, covers_any
from keyflow.operators.running import merged, running_sums
from keyflow.plans.drivers import decoded_shifts, decoded_tasks, latest_shift_states, shift_latest_state, task_events
from keyflow.session import computed_once

HOUR_MICROS = 3_600_000_000


def report_shifts(tasks: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each shift with the distinct ``tasks`` and all ``updates`` that its driver handled while it was active.

    ``tasks`` holds each task event once (``driver``, ``task_id``, ``ts``), ``shifts`` the state of every shift.
    """
    bounds = shifts.where("user_id is not null").select("shift_id", F.col("user_id").alias("driver"), "start_shift", "end_shift")
    during = covering(tasks, bounds, "driver", start="start_shift", end="end_shift")
    # Updates are added up by task first, which spreads a shift with very many.
    counts = (during.groupBy("shift_id", "task_id").agg(F.count("*").alias("updates"))
              .groupBy("shift_id").agg(F.count("task_id").alias("tasks"), F.sum("updates").alias("updates")))
    return shifts.join(merged(counts), "shift_id", "left").select(
        "shift_id", "user_id", "start_shift", "end_shift", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tasks", "updates")))


def shift_task_report(spark: SparkSession, tables: str) -> DataFrame:
    """Who worked each shift, when, and how many tasks the driver handled during it."""
    return report_shifts(computed_once(task_events(spark, tables)), shift_latest_state(spark, tables))


def tasks_outside_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Task events whose driver was not on shift at the time: wrong assignments or missing shift records."""
    shifts = shift_latest_state(spark, tables).where("user_id is not null").withColumnRenamed("user_id", "driver")
    events = coverage_depth(task_events(spark, tables, once=False), shifts, "driver", start="start_shift", end="end_shift")
    return events.where("depth = 0").select("partition", "offset", "ts", "task_id", F.col("driver").alias("user_id"))


def fleet_by_hour(tasks: DataFrame, shifts: DataFrame, hours: DataFrame, hours_per_bucket: int = 168) -> DataFrame:
    """For each hour of ``hours``: drivers on shift, how many of them had a task, and the tasks handled.

    ``tasks`` holds ``driver``, ``task_id`` and ``hour``, the number of the hour. A sweep over the hours in which shifts begin and end tells
    when each driver comes on duty and goes off, so an open shift costs one row, not one for every hour that it lasts.
    """
    start, end = F.col("start_shift"), F.col("end_shift")
    known = shifts.where(F.col("user_id").isNotNull() & covers_any(start, end))
    begins = F.coalesce(F.floor(F.unix_micros(start) / HOUR_MICROS), F.lit(-1 << 40))
    ends = F.ceil(F.unix_micros(end) / HOUR_MICROS)
    changes = (known.select(F.col("user_id").alias("driver"), F.inline(F.array(
        F.struct(begins.alias("hour"), F.lit(1).alias("change")), F.struct(ends.alias("hour"), F.lit(-1).alias("change"))))).where("hour is not null")
        .groupBy("driver", "hour").agg(F.sum("change").alias("change")).withColumn("side", F.lit(0)))
    busy = tasks.select("driver", "hour").distinct().select("*", F.lit(0).cast("long").alias("change"), F.lit(1).alias("side"))
    depths = computed_once(running_sums(changes.unionByName(busy), ["driver"], [F.col("hour"), F.col("side")], F.floor(F.col("hour") / hours_per_bucket), {"depth": "change"}))
    on_duty = (F.col("depth") > 0).cast("int") - (F.col("depth") > F.col("change")).cast("int")
    steps = depths.where("side = 0").groupBy("hour").agg(F.sum(on_duty).alias("step"))
    at_work = depths.where("side = 1 and depth > 0").groupBy("hour").agg(F.count("*").alias("busy"))
    handled = tasks.groupBy("hour").agg(F.count_distinct("task_id").alias("tasks"))
    # One row an hour from here on.
    swept = hours.select("hour", F.lit(True).alias("wanted")).join(steps, "hour", "full").withColumn(
        "on_shift", F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("hour")))
    counts = swept.where("wanted").join(at_work, "hour", "left").join(handled, "hour", "left")
    return counts.select(F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour"),
                         *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("on_shift", "busy", "tasks")))


def hourly_fleet_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """Staffing against demand for every hour in which anything was recorded."""
    hour = F.floor(F.unix_micros("ts") / HOUR_MICROS).alias("hour")
    tasks = computed_once(decoded_tasks(spark, tables, dedupe=False).select(F.col("user_id").alias("driver"), "task_id", hour).distinct())
    shifts = computed_once(decoded_shifts(spark, tables, dedupe=False).select("shift", "ts", "partition", "offset"))
    hours = tasks.select("hour").union(shifts.select(hour)).distinct()
    return fleet_by_hour(tasks.where("driver is not null"), latest_shift_states(shifts), hours)
