"""Jobs whose results outlast them: each writes its output to a store and returns what readers find there.

A store is a folder of named tables, feeds and logs, by default a new one under the session's checkpoint
folder. Outputs are published in whole batches. A job run again on the same store adds only what is
new, so a stopped job is simply run again. Records that cannot be decoded go to the store's ``quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.decode import (
    decode_count_records_flagged, decode_shifts_flagged, decode_tasks_flagged, encode_keyed_longs, reject_columns)
from keyflow.plans import drivers, logs, queues, reports, results, text
from keyflow.schemas import RECORD_ID, SHIFT_EVENT, TASK
from keyflow.session import run_dir
from keyflow.sinks.keyed_table import publish_changed, publish_folder, publish_new, published_batches, read_changes, refresh
from keyflow.sources.logs import read_log, records, table_path
from keyflow.sources.offsets import committed_positions, new_positions, records_to_process

PAYLOAD = ["key", "value", "timestamp"]


def _set_rejects_aside(flagged: DataFrame, wanted: list, store: str, reject: list[Column] | None = None,
                       identity: list[str] = RECORD_ID) -> DataFrame:
    """The ``wanted`` columns of a decoder's accepted rows, after adding its rejects to the quarantine.

    Both are written in one pass, so the log is read and parsed once, whatever then reads the accepted rows.
    """
    spark, folder, bad = flagged.sparkSession, run_dir(flagged.sparkSession, "decoded"), F.col("_bad")
    rows = flagged.select(F.when(~bad, F.struct(*wanted)).alias("row"), F.when(bad, F.struct(*(reject or reject_columns()))).alias("reject"),
                          F.when(bad, "rejected").otherwise("accepted").alias("verdict"))
    rows.write.partitionBy("verdict").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    publish_new(written.where("verdict = 'rejected'").select("reject.*").distinct(), f"{store}/quarantine", identity)
    return written.where("verdict = 'accepted'").select("row.*")


def decode_tasks(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Task records decoded to typed rows; those that cannot be decoded go to the quarantine."""
    recs = records(spark, table_path(tables, logs.TASKS), PAYLOAD)
    return _set_rejects_aside(decode_tasks_flagged(recs), ["partition", "offset", "ts", "key", *TASK.fieldNames()],
                              store or run_dir(spark, "decode-tasks"))


def decode_shifts(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Shift records decoded to typed rows; those that cannot be decoded go to the quarantine."""
    recs = records(spark, table_path(tables, logs.SHIFTS), PAYLOAD)
    return _set_rejects_aside(decode_shifts_flagged(recs), ["partition", "offset", "ts", "key", *SHIFT_EVENT.fieldNames()],
                              store or run_dir(spark, "decode-shifts"))


def decode_count_records(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Keyed 64-bit results; values of another length go to the quarantine."""
    flagged = decode_count_records_flagged(results.result_records(spark, tables))
    return _set_rejects_aside(flagged, [*RECORD_ID, "ts", "key", F.col("decoded").alias("value")],
                              store or run_dir(spark, "decode-count-records"))


def queue_tasks_decoded(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Task messages of the dispatch queue, decoded; bodies that cannot be decoded go to the quarantine."""
    return _set_rejects_aside(queues.queue_tasks_flagged(spark, tables), ["seq", "ts", *TASK.fieldNames()],
                              store or run_dir(spark, "queue-tasks"), [F.col(c) for c in ("seq", "ts", "body")], ["seq"])


def decode_rejects(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The quarantine of task and shift records that cannot be decoded."""
    return publish_new(logs.decode_rejects(spark, tables), f"{store or run_dir(spark, 'rejects')}/quarantine", RECORD_ID)


def multi_topic_split(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Both topics read once: decoded rows go to ``tasks`` and ``shifts``, the rest to the quarantine; returns the counts."""
    store = store or run_dir(spark, "topic-split")
    wanted = [*RECORD_ID, "ts", "key", "task", "shift_event"]
    good = _set_rejects_aside(logs.both_topics(spark, tables), wanted, store)
    ids = spark.read.parquet(f"{store}/quarantine").select(*RECORD_ID, F.lit(True).alias("_bad"))
    for topic, event in (("tasks", "task"), ("shifts", "shift_event")):
        rows = good.where(F.col("topic") == topic).select(*RECORD_ID, "ts", "key", f"{event}.*").distinct()
        ids = ids.union(publish_new(rows, f"{store}/{topic}", RECORD_ID).select(*RECORD_ID, F.lit(False)))
    return logs.count_verdicts(ids)


def _shift_events(spark: SparkSession, tables: str, store: str) -> DataFrame:
    shift = F.struct("shift.user_id", "shift.start_shift", "shift.end_shift").alias("shift")
    flagged = decode_shifts_flagged(read_log(spark, table_path(tables, logs.SHIFTS)))
    return drivers.shift_events_of(_set_rejects_aside(flagged, [shift, "ts", "partition", "offset"], store))


def _task_events(spark: SparkSession, tables: str, store: str) -> DataFrame:
    flagged = decode_tasks_flagged(read_log(spark, table_path(tables, logs.TASKS)))
    return drivers.task_events_of(_set_rejects_aside(flagged, ["user_id", "task_id", "ts", "partition", "offset"], store))


def active_drivers(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """On-shift drivers with their distinct task counts, kept as the table ``active_drivers``."""
    store = store or run_dir(spark, "active-drivers")
    rows = drivers.active_drivers_from(_task_events(spark, tables, store), _shift_events(spark, tables, store))
    return refresh(rows, f"{store}/active_drivers")


def on_shift_roster(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Drivers on shift, each with value 1, kept as the table ``on_shift_roster``."""
    store = store or run_dir(spark, "on-shift-roster")
    return refresh(drivers.on_shift_roster_from(_shift_events(spark, tables, store)), f"{store}/on_shift_roster")


def shift_task_pair_counts(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Per driver the pairs of an active shift event and a task event within an hour, kept as a table."""
    store = store or run_dir(spark, "pair-counts")
    active = _shift_events(spark, tables, store).where("active").select("driver", "ts", "partition", "offset")
    return refresh(drivers.pair_counts_from(_task_events(spark, tables, store), active), f"{store}/shift_task_pair_counts")


def word_count(spark: SparkSession, tables: str, store: str | None = None, topic: str = "word-count-output") -> DataFrame:
    """Word counts kept as the table ``word_count``; every change of a count is also a record of ``topic``."""
    store = store or run_dir(spark, "word-count")
    table, out = f"{store}/word_count", f"{store}/{topic}"
    counts = refresh(text.word_count(spark, tables), table, "word", "count")
    for batch_id in sorted(set(published_batches(spark, table)) - set(published_batches(spark, out))):
        publish_folder(encode_keyed_longs(read_changes(spark, table).where(F.col("batch_id") == batch_id), topic), out, batch_id)
    return counts.select(F.col("key").alias("word"), F.col("value").alias("count"))


def change_feed(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """A changelog topic published as a feed of upserts and deletes that streaming jobs can follow."""
    return publish_new(results.change_feed(spark, tables), f"{store or run_dir(spark, 'change-feed')}/feed", ["partition", "offset"])


def active_drivers_change_feed(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The published feed of the active-driver table. A late record that alters an earlier change adds the altered one to a later batch."""
    return publish_changed(drivers.active_drivers_change_feed(spark, tables), f"{store or run_dir(spark, 'driver-feed')}/feed",
                           ["partition", "offset"])


def on_shift_roster_change_feed(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The published feed of the on-shift roster."""
    return publish_new(drivers.on_shift_roster_change_feed(spark, tables), f"{store or run_dir(spark, 'roster-feed')}/feed",
                       ["partition", "offset"])


def queue_outbox(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """A topic's records addressed to a message exchange, appended to the store's ``outbox``."""
    return publish_new(results.queue_outbox(spark, tables), f"{store or run_dir(spark, 'outbox')}/outbox", RECORD_ID)


def changelog_compaction(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The latest record per topic and key, written as a new version of the changelogs."""
    folder = f"{store or run_dir(spark, 'compaction')}/changelogs"
    version = max(published_batches(spark, folder), default=-1) + 1
    publish_folder(results.changelog_compaction(spark, tables), folder, version)
    return spark.read.parquet(f"{folder}/batch_id={version}")


def task_history(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Every task's versions, written as a new version of the table ``task_history``."""
    folder = f"{store or run_dir(spark, 'history')}/task_history"
    version = max(published_batches(spark, folder), default=-1) + 1
    publish_folder(reports.task_history(spark, tables), folder, version)
    return spark.read.parquet(f"{folder}/batch_id={version}")


def log_archive(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """All record logs archived by topic and day, each record once and unchanged; returns what each day holds.

    The folder ``archive`` has the topic and day of its records in the paths of their files, as ``log`` and ``day``.
    """
    recs = read_log(spark, *(table_path(tables, name) for name in logs.RECORD_LOGS)).dropDuplicates(RECORD_ID)
    dated = recs.withColumns({"log": F.col("topic"), "day": F.to_date("timestamp")})
    archived = publish_new(dated, f"{store or run_dir(spark, 'archive')}/archive", RECORD_ID, ["log", "day"])
    return archived.groupBy("topic", "day").agg(F.count("*").alias("records"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"))


def _with_lines(rows: DataFrame, store: str, line: Column) -> DataFrame:
    """The rows, published, and each as a line of text files beside them.

    Every batch of rows has its batch of lines. One that a stopped run left out is written by the next.
    """
    folder, lines, spark = f"{store}/records", f"{store}/lines", rows.sparkSession
    held = publish_new(rows, folder, [c for c in RECORD_ID if c in rows.columns])
    for batch_id in sorted(set(published_batches(spark, folder)) - set(published_batches(spark, lines))):
        batch = spark.read.schema(rows.schema).parquet(f"{folder}/batch_id={batch_id}")
        publish_folder(batch.select(line.alias("line")), lines, batch_id, file_format="text")
    return held


def print_records(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Each task record as a text line of key and value, written to text files."""
    return _with_lines(logs.print_records(spark, tables), store or run_dir(spark, "print-records"), F.col("line"))


def event_id_trace(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The id of every decoded task and shift record, written as a line each to text files."""
    return _with_lines(logs.event_id_trace(spark, tables), store or run_dir(spark, "id-trace"),
                       F.concat_ws(" ", "topic", "partition", "offset", F.coalesce(F.col("id").cast("string"), F.lit("null"))))


def offset_replay(spark: SparkSession, tables: str, store: str | None = None, group: str = "driver-activity",
                  process: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The records a consumer group has still to process. ``process`` is called with them, then the new positions are recorded.

    Each run on a store takes up where the last one ended. If ``process`` fails, or the run stops before the positions are recorded, the
    next run hands over the same records again.
    """
    store = store or run_dir(spark, "offset-replay")
    commits = spark.read.parquet(table_path(tables, "offset_commits")).select("consumer_group", "topic", "partition", "next_offset")
    runs = len(published_batches(spark, f"{store}/positions"))
    if runs:
        commits = commits.union(spark.read.parquet(f"{store}/positions").select(*commits.columns))
    recs = read_log(spark, table_path(tables, logs.TASKS), table_path(tables, logs.SHIFTS)).select(*RECORD_ID)
    publish_folder(records_to_process(recs, committed_positions(commits, group)).distinct(), f"{store}/taken", runs)
    taken = spark.read.parquet(f"{store}/taken/batch_id={runs}").select(*RECORD_ID)
    if process is not None:
        process(taken)
    publish_folder(new_positions(taken, group), f"{store}/positions", runs)
    return taken
