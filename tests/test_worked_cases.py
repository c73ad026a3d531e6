"""Worked cases for the operators, on small inputs built here (ties, bounds, tombstones, bad JSON)."""

import datetime as dt
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from keyflow.functions.codecs import lenient_long, long_from_bytes, long_to_bytes
from keyflow.functions.jsonfields import time_field
from keyflow.functions.shifts import is_active
from keyflow.functions.text import line_words
from keyflow.operators.asof import asof_lookup
from keyflow.operators.decode import decode_shifts, decode_tasks
from keyflow.operators.tables import fold_zero_deletes, latest_nonzero
from keyflow.plans import drivers, tables as task_tables, text
from keyflow.session import scratch_dir
from keyflow.sources.logs import distinct_records

from helpers import log_df, rec, t, write_tables

TOKENS = [
    ("Hello, World!", ["hello", "world"], ["hello", "world"]),
    (" lead", ["lead"], ["", "lead"]),
    ("", [], [""]),
    ("!!!", [], []),
    ("café Straße", ["caf", "stra", "e"], ["caf", "stra", "e"]),
    ("a_b 42", ["a_b", "42"], ["a_b", "42"]),
    ("don't", ["don", "t"], ["don", "t"]),
    ("end.\n", ["end"], ["end"]),
    ("¿Qué?", ["qu"], ["", "qu"]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in TOKENS], "line string")
    got = df.select("line", line_words(F.col("line")).alias("w"),
                    line_words(F.col("line"), keep_empty=True).alias("k")).collect()
    by_line = {r.line: (list(r.w), list(r.k)) for r in got}
    for line, words, keep in TOKENS:
        assert by_line[line] == (words, keep), line


# Start, end and whether the shift is active at time 10.
ACTIVE_AT_10 = [(5, None, True), (5, 15, True), (5, 10, False), (5, 8, False), (10, 15, False),
                (12, 15, False), (10, None, False), (12, None, False), (None, 15, True), (None, 8, False),
                (None, None, False)]


def test_shift_is_active(spark):
    rows = [(None if s is None else t(s), None if e is None else t(e), want) for s, e, want in ACTIVE_AT_10]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, want boolean")
    out = df.select(is_active(F.col("s"), F.col("e"), F.lit(t(10))).alias("got"), "want").collect()
    assert all(r.got == r.want for r in out)
    assert all(r.got is not None for r in out)


# Values of one key in order, the latest-with-delete result, and the exact fold.
FOLDS = [([2, 5], 5, 5), ([5, 0], None, None), ([5, 0, 3], 3, 3), ([0], None, 0), ([0, 0], None, None),
         ([5, 0, 0], None, 0)]


@pytest.mark.parametrize("values,latest,fold", FOLDS)
def test_latest_and_fold(spark, values, latest, fold):
    rows = [("k", t(i), 0, i, v) for i, v in enumerate(values)]
    ev = spark.createDataFrame(rows, "key string, ts timestamp, partition int, offset bigint, v bigint")
    got_latest = {r.key: r.value for r in latest_nonzero(ev).collect()}
    got_fold = {r.key: r.value for r in fold_zero_deletes(ev).collect()}
    assert got_latest.get("k") == latest
    assert got_fold.get("k") == fold


def task(offset, ts, driver, task_id):
    return rec("tasks", 0, offset, t(ts), str(task_id), {"task_id": task_id, "user_id": driver, "status": 1})


def shift(offset, ts, driver, start, end=None, partition=0):
    body = {"merchant_id": 1, "shift_id": offset, "shift": {
        "id": offset, "user_id": driver, "start_shift": None if start is None else int(t(start).replace(
            tzinfo=dt.timezone.utc).timestamp() * 1000),
        "end_shift": None if end is None else int(t(end).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}}
    return rec("shifts", partition, offset, t(ts), str(offset), body)


def test_active_drivers_worked_case(spark):
    # Made-up drivers, tasks and shifts for this test.
    # Times 1..7 of the flagship's worked case; shift events start at time 0 and stay open unless ended.
    tasks = [task(1, 2, "A", 1), task(2, 2, "A", 2), task(3, 2, "A", 2), task(4, 4, "B", 3), task(5, 4, "A", 4),
             rec("tasks", 0, 6, t(4), "9", {"task_id": 9, "user_id": None}), task(7, 6, "B", 5)]
    shifts = [shift(1, 1, "A", 0), shift(2, 3, "A", 0), shift(3, 5, "A", 0), shift(4, 6, "B", 0),
              shift(5, 7, "A", 0, 6.5)]
    folder = write_tables(spark, {"task_log": log_df(spark, tasks), "shift_log": log_df(spark, shifts)})
    expected = {1: {}, 2: {}, 3: {"A": 2}, 4: {"A": 2}, 5: {"A": 3}, 6: {"A": 3, "B": 2}, 7: {"B": 2}}
    for time, table in expected.items():
        until = t(time)
        got = drivers.active_drivers_from(drivers.task_events(spark, folder, until=until),
                                          drivers.shift_events(spark, folder, until=until)).collect()
        assert {r.key: r.value for r in got} == table, time


def test_asof_lookup_with_tombstone(spark):
    changes = spark.createDataFrame([("k", t(1), 0, 1, 7), ("k", t(3), 0, 2, None), ("k", t(5), 0, 3, 9)],
                                    "key string, ts timestamp, partition int, offset bigint, value bigint")
    stream = spark.createDataFrame([("k", t(s), 1, i) for i, s in enumerate([0, 2, 4, 5])],
                                   "key string, ts timestamp, partition int, offset bigint")
    got = sorted((r.ts, r.value) for r in asof_lookup(stream, changes, "key", bucket_seconds=2).collect())
    assert got == [(t(2), 7), (t(5), 9)]


def test_interval_pairs_bounds_and_retries(spark):
    noon = 12 * 3600
    tasks = [task(i, noon + d, "A", i) for i, d in enumerate([-3600.001, -3600, 3600, 3600.001])]
    one = [shift(1, noon, "A", 0)]
    twice = one + [shift(2, noon, "A", 0)]
    for shifts, pairs in [(one, 2), (twice, 4)]:
        folder = write_tables(spark, {"task_log": log_df(spark, tasks), "shift_log": log_df(spark, shifts)})
        counts = {r.key: r.value for r in drivers.shift_task_pair_counts(spark, folder).collect()}
        assert counts == {"A": pairs}
        assert drivers.stream_interval_join(spark, folder).count() == pairs


def test_table_retraction(spark):
    # t1->A, t2->A, t1->B, t2 deleted: A=1; A=2; A=1,B=1; B=1.
    steps = [("t1", "A"), ("t2", "A"), ("t1", "B"), ("t2", None)]
    rows = []
    for i, (k, d) in enumerate(steps):
        rows.append(rec("tasks", 0, i, t(i), k, None if d is None else {"task_id": i, "user_id": d}))
    expected = [{"A": 1}, {"A": 2}, {"A": 1, "B": 1}, {"B": 1}]
    for n, want in enumerate(expected, start=1):
        folder = write_tables(spark, {"task_log": log_df(spark, rows[:n])})
        got = {r.key: r.value for r in task_tables.table_aggregate_retract(spark, folder).collect()}
        assert got == want
        deltas = task_tables.table_regroup_deltas(spark, folder).groupBy("grp").agg(F.sum("delta").alias("s"))
        assert {r.grp: r.s for r in deltas.collect() if r.s != 0} == want


def test_hopping_windows_of_one_record(spark):
    folder = write_tables(spark, {"line_log": log_df(spark, [rec("q-in5", 0, 0, t(1.25), None, "word")])})
    got = sorted((r.start, r.end) for r in text.windowed_word_count(spark, folder).collect())
    assert got == [(t(0.5), t(1.5)), (t(1.0), t(2.0))]


def test_late_records_one_day_delay(spark):
    day = 86400
    rows = [rec("q-in5", 0, 0, t(10 * day), None, "a"), rec("q-in5", 0, 1, t(9.5 * day), None, "b"),
            rec("q-in5", 0, 2, t(5 * day), None, "c")]
    folder = write_tables(spark, {"line_log": log_df(spark, rows)})
    got = [(r.offset, r.watermark) for r in text.late_records(spark, folder).collect()]
    assert got == [(2, t(9 * day))]


def test_long_codec(spark):
    df = spark.createDataFrame([(258,), (-1,), (2 ** 63 - 1,), (-(2 ** 63),), (0,)], "v bigint")
    out = df.select("v", F.hex(long_to_bytes(F.col("v"))).alias("h"),
                    long_from_bytes(long_to_bytes(F.col("v"))).alias("back")).collect()
    hexes = {r.v: r.h for r in out}
    assert hexes[258] == "0000000000000102" and hexes[-1] == "FFFFFFFFFFFFFFFF"
    assert all(r.v == r.back for r in out)


def test_lenient_values(spark):
    df = spark.createDataFrame([(bytes.fromhex("0000000000000007"),), (b"7",), (b"x",), (None,)], "b binary")
    assert [r.v for r in df.select(lenient_long(F.col("b")).alias("v")).collect()] == [7, 0, 0, None]


def test_task_decoding(spark):
    # Made-up payloads for this test; several are deliberately broken or mistyped.
    rows = [rec("tasks", 0, 0, t(0), "1", "{bad"), rec("tasks", 0, 1, t(0), "7", '{"task_id":"7"}'),
            rec("tasks", 0, 2, t(0), "8", '{"task_id":8,"user_id":42,"eta_minutes":3}'),
            rec("tasks", 0, 3, t(0), "9", None), rec("tasks", 0, 4, t(0), "10", '{"task_id":true}'),
            rec("tasks", 0, 5, t(0), "11", '{"task_id":1,"user_id":{"a":1}}'),
            rec("tasks", 0, 6, t(0), "12", '{"task_id":1,"last_assigned_time":"yesterday"}'),
            rec("tasks", 0, 7, t(0), "13", '"just text"'), rec("tasks", 0, 8, t(0), "14", "ping")]
    good, bad = decode_tasks(distinct_records(log_df(spark, rows)))
    assert sorted((r.offset, r.task_id, r.user_id) for r in good.collect()) == [(1, 7, None), (2, 8, "42")]
    assert sorted((r.offset, r.reason) for r in bad.collect()) == [
        (0, "malformed"), (3, "null"), (4, "malformed"), (5, "malformed"), (6, "malformed"),
        (7, "malformed"), (8, "malformed")]


def test_only_one_strict_json_object_is_decoded(spark):
    # Deliberately broken payloads, made up for the test.
    broken = ['{"task_id":2} trailing', '{"task_id":9}{"task_id":10}', "{'task_id':3}", '{"team_ids":[1,2]}',
              '{"team_ids":[{"a":1}]}', '{"last_assigned_time":"1772409600000"}', '[{"task_id":1}]', "7"]
    sound = [' {"task_id":"4","team_ids":["1",null]}\n', '{"last_assigned_time":1772409600000}', '{"last_assigned_time":null}']
    rows = [rec("tasks", 0, i, t(i), str(i), text) for i, text in enumerate(broken + sound)]
    good, bad = decode_tasks(log_df(spark, rows))
    assert sorted(r.offset for r in bad.collect()) == list(range(len(broken)))
    times = {r.offset: (r.team_ids, r.last_assigned_time) for r in good.collect()}
    assert times == {8: (["1", None], None), 9: (None, t(0)), 10: (None, None)}


def test_a_cluster_needs_shared_storage():
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext._jsc.sc().getCheckpointDir().isDefined.return_value = False
    session.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError):
        scratch_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert scratch_dir(session) == "hdfs:///shared"


def test_event_times(spark):
    df = spark.createDataFrame([("1537960739175",), ('"2018-09-26T11:18:59.175Z"',)], "raw string")
    value, _ = time_field(F.parse_json("raw"))
    got = [r.v for r in df.select(value.alias("v")).collect()]
    assert got[0] == got[1] is not None


def test_a_dominant_driver_counts_the_same_without_broadcasts(spark):
    tasks = [rec("tasks", 0, i, t(i), str(i), {"task_id": i, "user_id": "1" if i % 10 else "2"}) for i in range(3000)]
    shift = {"start_shift": "2026-03-02T00:00:00Z", "end_shift": "2026-03-03T00:00:00Z"}
    shifts = [rec("shifts", 0, i, t(2000), str(i), {"shift_id": i, "shift": shift | {"user_id": str(i)}}) for i in (1, 2, 3)]
    folder = write_tables(spark, {"task_log": log_df(spark, tasks), "shift_log": log_df(spark, shifts)})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (before, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            got = {r.key: r.value for r in drivers.active_drivers(spark, folder).collect()}
            assert got == {"1": 1800, "2": 201}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pair_counts_do_not_depend_on_bucket_splits(spark, tiny, odd):
    for tables in (tiny, odd):
        tasks = drivers.task_events(spark, tables, once=False)
        shifts = drivers._active_shifts(spark, tables, once=False)
        base = {r.key: r.value for r in drivers.pair_counts_from(tasks, shifts, splits=1).collect()}
        for splits in (2, 4, 9):
            got = {r.key: r.value for r in drivers.pair_counts_from(tasks, shifts, splits=splits).collect()}
            assert got == base, splits


def test_tasks_recorded_in_several_partitions(spark):
    # Made-up tasks: 1 moves from A to B in a partition with lower offsets, 2 stays in one partition and its last record is a late one.
    def moved(partition, offset, ts, task_id, driver):
        return rec("tasks", partition, offset, t(ts), str(task_id), {"task_id": task_id, "user_id": driver})
    log = [moved(0, 10, 1, 1, "A"), moved(1, 3, 5, 1, "B"), moved(0, 11, 9, 2, "A"), moved(0, 12, 4, 2, "C"), moved(0, 13, 3, 1, "D")]
    folder = write_tables(spark, {"task_log": log_df(spark, log)})
    assert {r.key: r.value for r in task_tables.table_aggregate_retract(spark, folder).collect()} == {"B": 1, "C": 1}
    deltas = task_tables.table_regroup_deltas(spark, folder).groupBy("grp").agg(F.sum("delta").alias("value")).where("value != 0").collect()
    assert {r.grp: r.value for r in deltas} == {"B": 1, "C": 1}
    moves = sorted((r.key, r.from_driver, r.to_driver) for r in task_tables.task_reassignments(spark, folder).collect())
    assert moves == [("1", "A", "D"), ("1", "D", "B"), ("2", "A", "C")]


@pytest.mark.parametrize("value", ['{"task_id":1}] trailing', '{"task_id":1}],[{"task_id":2}', '{"task_id":1},2] x', '{"task_id":1}}', '{"task_id":1},"a":2', "[]", "3", ""])
def test_payloads_that_are_not_one_object(spark, value):
    # Payloads broken on purpose.
    good, bad = decode_tasks(log_df(spark, [rec("tasks", 0, 0, t(0), "1", value), rec("tasks", 0, 1, t(0), "1", ' {"task_id":1}\n')]))
    assert ([r.offset for r in good.collect()], [r.offset for r in bad.collect()]) == ([1], [0])


# Made-up shift payloads with the decoded (shift_id, id, user_id, start_shift, end_shift), or None if they are to be rejected.
SHIFT_PAYLOADS = [
    ({"shift_id": "7", "shift": {"id": 8, "user_id": 12, "start_shift": 1772409600000, "end_shift": "2026-03-02T01:00:00+01:00"}}, (7, 8, "12", t(0), t(0))),
    ({"shift": {"user_id": "a", "end_shift": None, "unknown": 1}}, (0, 0, "a", None, None)),
    ({"shift_id": 3, "shift": None, "lat": 1.5}, (3, None, None, None, None)),
    ({"shift_id": 3.5}, None), ({"shift": 4}, None), ({"shift": {"user_id": {"a": 1}}}, None), ({"shift": {"user_id": True}}, None),
    ({"shift": {"start_shift": "2026-03-02T00:00:00"}}, None), ({"shift": {"start_shift": 1.5}}, None), ({"lat": [1]}, None),
]


def test_decoded_shifts(spark):
    records = log_df(spark, [rec("shifts", 0, i, t(0), None, payload) for i, (payload, _) in enumerate(SHIFT_PAYLOADS)])
    good, bad = decode_shifts(records)
    got = {r.offset: (r.shift_id, *(r.shift[f] if r.shift else None for f in ("id", "user_id", "start_shift", "end_shift"))) for r in good.collect()}
    assert got == {i: want for i, (_, want) in enumerate(SHIFT_PAYLOADS) if want}
    assert {r.offset for r in bad.collect()} == {i for i, (_, want) in enumerate(SHIFT_PAYLOADS) if not want}
