"""Stored results read back equal the jobs' rows, follow a growing log, and stay as they are when a job runs again."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflow.plans import drivers, logs, queues, reports, results, steps, stored, text
from keyflow.sinks.keyed_table import snapshot
from keyflow.sources.logs import read_log, table_path

from helpers import assert_same_rows, log_df, rec, t, write_tables

# Each stored job with the plan of its rows and the outputs that it leaves beside them.
JOBS = {
    "decode_tasks": (logs, ["quarantine"]), "decode_shifts": (steps, ["quarantine"]), "decode_count_records": (results, ["quarantine"]),
    "queue_tasks_decoded": (queues, ["quarantine"]), "decode_rejects": (logs, ["quarantine"]),
    "multi_topic_split": (logs, ["quarantine", "tasks", "shifts"]), "active_drivers": (drivers, ["quarantine", "active_drivers"]),
    "on_shift_roster": (drivers, ["quarantine", "on_shift_roster"]),
    "shift_task_pair_counts": (drivers, ["quarantine", "shift_task_pair_counts"]), "word_count": (text, ["word_count", "word-count-output"]),
    "change_feed": (results, ["feed"]), "active_drivers_change_feed": (drivers, ["feed"]), "on_shift_roster_change_feed": (drivers, ["feed"]),
    "queue_outbox": (results, ["outbox"]), "changelog_compaction": (results, ["changelogs"]), "print_records": (logs, ["records"]),
    "event_id_trace": (logs, ["records"]), "task_history": (reports, ["task_history"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_stored_rows_survive_a_second_run(spark, odd, name):
    module, outputs = JOBS[name]
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    want = getattr(module, name)(spark, odd).toPandas()
    counts = []
    for _ in range(2):
        assert_same_rows(getattr(stored, name)(spark, odd, store), want)
        kept = [spark.read.parquet(os.path.join(store, output)) for output in outputs]
        counts.append([df.where("batch_id = 0").count() if name in ("changelog_compaction", "task_history") else df.count() for df in kept])
    assert counts[0] == counts[1] and counts[0][-1] > 0
    if os.path.exists(os.path.join(store, "lines")):
        assert spark.read.text(os.path.join(store, "lines")).count() == len(want)


def test_quarantine_holds_each_reject_once(spark, odd):
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    stored.active_drivers(spark, odd, store)
    held = spark.read.parquet(os.path.join(store, "quarantine")).drop("batch_id")
    assert_same_rows(held, logs.decode_rejects(spark, odd).toPandas())


def test_tables_follow_a_growing_log(spark, tiny):
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    whole = {name: read_log(spark, table_path(tiny, name)) for name in ("task_log", "shift_log", "line_log")}
    early = write_tables(spark, {name: log.where(F.col("timestamp") < "2026-03-16") for name, log in whole.items()})
    for tables in (early, tiny):
        assert_same_rows(stored.active_drivers(spark, tables, store), drivers.active_drivers(spark, tables).toPandas())
        assert_same_rows(stored.word_count(spark, tables, store), text.word_count(spark, tables).toPandas())
    assert_same_rows(snapshot(spark, os.path.join(store, "active_drivers")), drivers.active_drivers(spark, tiny).toPandas())


def test_replay_goes_on_from_recorded_positions(spark, tiny):
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    assert_same_rows(stored.offset_replay(spark, tiny, store), logs.offset_replay(spark, tiny).toPandas())
    assert stored.offset_replay(spark, tiny, store).count() == 0


def test_failed_processing_is_repeated(spark, tiny):
    store, seen = tempfile.mkdtemp(prefix="keyflow-store-"), []

    def process(taken):
        seen.append(taken.count())
        if len(seen) == 1:
            raise OSError("made up for the test")

    with pytest.raises(OSError):
        stored.offset_replay(spark, tiny, store, process=process)
    stored.offset_replay(spark, tiny, store, process=process)
    stored.offset_replay(spark, tiny, store, process=process)
    assert seen[0] == seen[1] > 0 and seen[2] == 0


def test_lines_left_out_by_a_stopped_run_are_written_later(spark, tiny, monkeypatch):
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    publish = stored.publish_folder

    def stop_at_lines(*args, **options):
        if "file_format" in options:
            raise OSError("made up for the test")
        return publish(*args, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored, "publish_folder", stop_at_lines)
        stored.print_records(spark, tiny, store)
    rows = stored.print_records(spark, tiny, store).count()
    assert spark.read.text(os.path.join(store, "lines")).count() == rows > 0


def test_feed_of_altered_changes(spark):
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    shift = rec("shifts", 0, 0, t(9), None, {"shift": {"user_id": "A", "start_shift": "2026-03-02T00:00:00Z"}})
    tasks = [rec("tasks", 0, i, t(i), None, {"task_id": i, "user_id": "A"}) for i in range(2)]
    for known in (1, 2, 2, 1):
        folder = write_tables(spark, {"task_log": log_df(spark, tasks[:known]), "shift_log": log_df(spark, [shift])})
        feed = stored.active_drivers_change_feed(spark, folder, store)
        assert [(r.key, r.op, r.value, r.offset) for r in feed.collect()] == [("A", "upsert", known, 0)]
    assert spark.read.parquet(os.path.join(store, "feed")).count() == 3


def test_archive_takes_each_record_once(spark, odd):
    store = tempfile.mkdtemp(prefix="keyflow-store-")
    logs_of = {name: read_log(spark, table_path(odd, name)) for name in ("task_log", "shift_log", "line_log", "result_log")}
    half = write_tables(spark, {name: log.where("offset % 2 = 0") for name, log in logs_of.items()})
    stored.log_archive(spark, half, store)
    for _ in range(2):
        report = stored.log_archive(spark, odd, store)
    assert_same_rows(report, stored.log_archive(spark, odd).toPandas())
    archive = spark.read.parquet(os.path.join(store, "archive"))
    kept = archive.where("log = 'tasks'").select(logs_of["task_log"].columns)
    assert kept.exceptAll(logs_of["task_log"].distinct()).count() == 0 == logs_of["task_log"].distinct().exceptAll(kept).count()
