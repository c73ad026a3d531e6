"""Interval operators, folds and table comparison against plain Python, on made-up drivers, shifts and tasks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators.compare import differences
from keyflow.operators.folds import fold_events
from keyflow.operators.intervals import coverage_depth, covering
from keyflow.plans import custom, steps
from keyflow.plans.shifts import fleet_by_hour, report_shifts

from helpers import assert_same_rows, log_df, rec, t, write_tables

HOUR = 3600
TASKS = "driver string, task_id bigint, ts timestamp, partition int, offset bigint"
SHIFTS = "shift_id bigint, user_id string, start_shift timestamp, end_shift timestamp"


@pytest.fixture(scope="module")
def work():
    """Tasks and overlapping, open, empty and reversed shifts, many of which begin or end at a task's instant."""
    rng = random.Random(7)
    tasks = [(rng.choice("AAAB"), rng.choice([None, *range(20)]), t(rng.randrange(60 * 24) * HOUR / 2), 0, i) for i in range(300)]
    shifts = [(1, "A", t(1000 * HOUR), None), (2, "A", None, t(5 * HOUR)), (3, "B", None, None), (4, "A", t(9), t(9)), (5, "A", t(90), t(9)), (6, None, t(0), None), (7, "C", t(0), None)]
    for i in range(40):
        start = rng.randrange(700) * HOUR
        shifts.append((10 + i, rng.choice("AB"), t(start), t(start + rng.choice([1, 8, 12, 300]) * HOUR)))
    return tasks, shifts


def covers(shift, driver, ts):
    _, user, start, end = shift
    return user == driver and (start or end) is not None and (start is None or start < ts) and (end is None or end > ts)


def test_intervals_that_cover_instants(spark, work):
    tasks, shifts = work
    events, held = spark.createDataFrame(tasks, TASKS), spark.createDataFrame(shifts, SHIFTS)
    bounds = held.withColumnRenamed("user_id", "driver")
    want = sorted((task[4], shift[0]) for task in tasks for shift in shifts if covers(shift, task[0], task[2]))
    for seconds in (900, 86400):
        found = covering(events, bounds, "driver", start="start_shift", end="end_shift", bucket_seconds=seconds)
        assert sorted((r.offset, r.shift_id) for r in found.collect()) == want
        depths = coverage_depth(events, bounds.drop("shift_id"), "driver", start="start_shift", end="end_shift", bucket_seconds=seconds)
        assert {r.offset: r.depth for r in depths.collect()} == {task[4]: sum(o == task[4] for o, _ in want) for task in tasks}
    report = {r.shift_id: (r.tasks, r.updates) for r in report_shifts(events, held).collect()}
    ids = {task[4]: task[1] for task in tasks}
    for shift in shifts:
        during = [ids[offset] for offset, shift_id in want if shift_id == shift[0]]
        assert report[shift[0]] == (len(set(during) - {None}), len(during))
    assert report_shifts(events.where("false"), held).selectExpr("sum(updates)").first()[0] == 0


def test_fleet_by_hour(spark, work):
    tasks, shifts = work
    first = int(t(0).replace(tzinfo=dt.timezone.utc).timestamp()) // HOUR
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour")
    hours = [first - 50, *range(first, first + 1100, 7)]
    got = fleet_by_hour(spark.createDataFrame(tasks, TASKS).select("driver", "task_id", hour), spark.createDataFrame(shifts, SHIFTS),
                        spark.createDataFrame([(h,) for h in hours], "hour bigint"), hours_per_bucket=50)
    want = []
    for h in hours:
        begin, end = t((h - first) * HOUR), t((h - first + 1) * HOUR)
        staff = {s[1] for s in shifts if s[1] and (s[2] or s[3]) and (not s[2] or s[2] < end) and (not s[3] or s[3] > begin) and not (s[2] and s[3] and s[2] >= s[3])}
        during = [task for task in tasks if begin <= task[2] < end]
        want.append((begin, len(staff), len(staff & {task[0] for task in during}), len({task[1] for task in during} - {None})))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_folds_with_a_function_of_the_caller(spark, odd):
    assert_same_rows(custom.custom_keyed_fold(spark, odd, custom.roster_state), custom.custom_keyed_fold(spark, odd).toPandas())
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        rows = [(key, i, v) for key in "abc" for i, v in enumerate([4, 1, 0, 2, 5])] + [("gone", 0, 0), (None, 0, 1)]
        events = spark.createDataFrame(rows, "key string, at int, v int").repartition(3)
        # A 0 deletes the sum so far, which then starts from 100 again.
        sums = fold_events(events, "key", ["at"], lambda state, event: state + event.v if event.v else None, "value bigint", initial=lambda: 100)
        assert sorted(map(tuple, sums.collect())) == [("a", 107), ("b", 107), ("c", 107)]
        assert fold_events(events.where("false"), "key", ["at"], lambda state, event: 1, "value bigint").count() == 0
    finally:
        spark.conf.set(size, before)


def test_digests_with_a_function_of_the_caller(spark, tiny):
    last = custom.driver_task_digests(spark, tiny, step=lambda state, event: (event.ts, (state or (None, 0))[1] + 1), output="last timestamp, events bigint")
    digests = custom.driver_task_digests(spark, tiny).groupBy("key").agg(F.max("end").alias("last"), F.sum("updates").alias("events"))
    assert_same_rows(last, digests.toPandas())


def test_differences_between_tables(spark):
    rows = {f"k{i}": i for i in range(500)}
    left = spark.createDataFrame(list((rows | {"extra": 1, "changed": 2}).items()), "key string, value bigint")
    right = spark.createDataFrame(list((rows | {"missing": 0, "changed": 3}).items()), "key string, value bigint")
    for buckets in (1, 64, 65_536):
        found = {(r.key, r.left, r.right) for r in differences(left, right, buckets=buckets).collect()}
        assert found == {("extra", 1, None), ("missing", None, 0), ("changed", 2, 3)}
    assert differences(left, left).count() == 0


def test_shifts_against_a_clock(spark):
    shift = {"user_id": "A", "start_shift": "2026-03-02T00:00:10Z", "end_shift": "2026-03-02T00:00:20Z"}
    folder = write_tables(spark, {"shift_log": log_df(spark, [rec("shifts", 0, 0, t(0), None, {"shift": shift})])})
    for second, places in ((5, (1, 1)), (10, (0, 1)), (15, (-1, 1)), (20, (-1, 0)), (25, (-1, -1))):
        row = steps.compare_to_clock(spark, folder, t(second)).first()
        assert (row.start_vs_now, row.end_vs_now) == places
    assert tuple(steps.compare_to_clock(spark, folder).first())[-2:] == (-1, -1)
