"""Plan checks: batch jobs stay on native operators and never form a cross product."""

import re

import pytest

from keyflow.operators import running
from keyflow.plans import custom, drivers, logs, reports, results, shifts, steps, tables, text

BATCH_JOBS = [text.word_count, text.windowed_word_count, text.table_changelog, text.late_records,
              drivers.active_drivers, drivers.stream_table_asof_join, drivers.shift_task_pair_counts,
              drivers.stream_interval_join, drivers.on_shift_roster, custom.custom_keyed_fold,
              drivers.distinct_tasks_per_driver, tables.table_aggregate_retract, tables.table_regroup_deltas,
              results.changelog_compaction, logs.partition_stats, logs.offset_replay, logs.consumer_lag]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cross_product(spark, tiny, job):
    plan = plan_text(job(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [drivers.stream_interval_join, reports.task_history, shifts.shift_task_report], ids=lambda j: j.__name__)
def test_sides_that_grow_with_the_log_are_not_broadcast(spark, tiny, job):
    plan = plan_text(job(spark, tiny))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_scan_is_pruned_and_filter_pushed(spark, tiny):
    plan = plan_text(drivers.active_drivers_as_of(spark, tiny))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("LessThanOrEqual(timestamp" in line for line in scans)
    for line in scans:
        read = line.split("FileScan parquet [")[1].split("]")[0]
        assert "headers" not in read and "timestamp_type" not in read


def test_flagship_starts_no_job_while_it_is_built(spark, tiny):
    spark.sparkContext.setJobGroup("flagship", "building")
    frame = drivers.active_drivers(spark, tiny)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("flagship")
    spark.sparkContext.setJobGroup("", "")
    assert not jobs and "task_id" in plan_text(frame)


@pytest.mark.parametrize("job", [drivers.stream_table_asof_join, shifts.tasks_outside_shifts, drivers.active_drivers_change_feed, steps.latest_with_tombstone, drivers.shift_task_pair_counts, custom.custom_mapper], ids=lambda j: j.__name__)
def test_a_longer_log_is_sorted_by_more_tasks(spark, tiny, monkeypatch, job):
    monkeypatch.setattr(running, "PARTITION_ROWS", 20)
    partitions = [int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_text(job(spark, tiny)))]
    assert partitions and min(partitions) > spark.sparkContext.defaultParallelism
