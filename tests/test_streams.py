"""Streaming jobs equal their batch forms across out-of-order arrival, micro-batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keyflow.plans import drivers, tables, text
from keyflow.sinks import keyed_table
from keyflow.sinks.keyed_table import publish_batch, snapshot
from keyflow.sources.logs import land_log, read_log, table_path

from helpers import log_df, rec, t, write_tables


def waves(spark, tables, name, base):
    """Land a log in two waves split by a hash of the record position, so arrival is out of time order."""
    folder = os.path.join(base, name)
    log = read_log(spark, table_path(tables, name))
    first = log.where(F.xxhash64("partition", "offset") % 2 == 0)
    rest = log.where(F.xxhash64("partition", "offset") % 2 != 0)
    return folder, (lambda: land_log(first, folder, files=2)), (lambda: land_log(rest, folder, files=2))


def run_in_waves(spark, tables, names, run):
    base = tempfile.mkdtemp(prefix="keyflow-stream-")
    landed = [waves(spark, tables, n, base) for n in names]
    for _, first, _ in landed:
        first()
    run(base, *[f for f, _, _ in landed])
    for _, _, rest in landed:
        rest()
    run(base, *[f for f, _, _ in landed])
    run(base, *[f for f, _, _ in landed])
    return base


def test_tables_are_read_from_their_last_compaction(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    table = os.path.join(tempfile.mkdtemp(prefix="keyflow-table-"), "table")
    for batch_id, values in enumerate(({"a": 1, "b": 1}, {"a": 2, "b": None}, {"c": 3}, {"a": None}, {"b": 5})):
        rows = spark.createDataFrame(list(values.items()), "key string, value bigint")
        publish_batch(keyed_table.as_changes(rows, batch_id), table, batch_id)
    assert keyed_table.published_batches(spark, os.path.join(table, keyed_table.TOGETHER)) == [1, 3]
    assert {r.key: r.value for r in snapshot(spark, table).collect()} == {"b": 5, "c": 3}
    assert {r.batch_id for r in keyed_table.read_changes(spark, table).collect()} == set(range(5))


def test_tasks_first_seen_at_one_moment_count_apart(spark):
    tasks = [rec("tasks", 0, i, t(1), None, {"task_id": i, "user_id": "A"}) for i in (1, 2)]
    shift = {"user_id": "A", "start_shift": "2026-03-02T00:00:00Z", "end_shift": None}
    folder = write_tables(spark, {"task_log": log_df(spark, tasks), "shift_log": log_df(spark, [rec("shifts", 0, 0, t(9), None, {"shift": shift})])})
    assert [r.tasks for r in drivers.stream_table_asof_join(spark, folder).collect()] == [2]
