"""Jobs over the record logs themselves: scans, decoding, tracing and log health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_text
from keyflow.functions.records import format_record
from keyflow.operators.decode import (
    accepted, decode_both_flagged, decode_shifts_flagged, decode_tasks_flagged, decode_text_records as decode_text,
    encode_tasks_json, rejects)
from keyflow.operators.running import running_max_before
from keyflow.schemas import RECORD_ID, TASK
from keyflow.session import computed_once
from keyflow.sources.logs import distinct_records, read_log, records, subscribe, table_path
from keyflow.sources.offsets import committed_positions, records_to_process

TASKS, SHIFTS, LINES, RESULTS = "task_log", "shift_log", "line_log", "result_log"
RECORD_LOGS = (TASKS, SHIFTS, LINES, RESULTS)
SCAN_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]


def topic_scan(spark: SparkSession, tables: str, log: str = TASKS) -> DataFrame:
    """A topic's records, each once, unchanged (null keys and values kept)."""
    return records(spark, table_path(tables, log), SCAN_COLUMNS).select(*SCAN_COLUMNS)


def decode_tasks(spark: SparkSession, tables: str) -> DataFrame:
    """Task records decoded to typed rows; rejected records are left to the quarantine."""
    recs = records(spark, table_path(tables, TASKS), ["key", "value", "timestamp"])
    return accepted(decode_tasks_flagged(recs), TASK.fieldNames())


def decode_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine of task and shift records that cannot be decoded.

    Records are decoded as they come and only the (few) rejected ones are
    de-duplicated, so copies never shuffle the good payloads.
    """
    cols = ["key", "value", "timestamp"]
    t = rejects(decode_tasks_flagged(_raw(spark, tables, TASKS, cols)))
    s = rejects(decode_shifts_flagged(_raw(spark, tables, SHIFTS, cols)))
    return t.unionByName(s).distinct()


def decode_text_records(spark: SparkSession, tables: str) -> DataFrame:
    """Text records with key and value decoded from UTF-8."""
    return decode_text(records(spark, table_path(tables, LINES), ["key", "value", "timestamp"]))


def encode_json_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded task rows written back as JSON text that decodes to the same values."""
    return encode_tasks_json(decode_tasks(spark, tables))


def _raw(spark: SparkSession, tables: str, name: str, columns: list[str]) -> DataFrame:
    """A log's records as they are stored (copies included), narrowed to ``columns``."""
    return read_log(spark, table_path(tables, name)).select(*RECORD_ID, *columns)


def both_topics(spark: SparkSession, tables: str) -> DataFrame:
    """The task and shift logs read as one input (copies included) and decoded by topic."""
    both = read_log(spark, table_path(tables, TASKS), table_path(tables, SHIFTS))
    return decode_both_flagged(subscribe(both, ["tasks", "shifts"]))


def count_verdicts(flagged: DataFrame) -> DataFrame:
    """Records, decoded and rejected per topic; copies are dropped on the narrow (record id, verdict) rows."""
    return flagged.select(*RECORD_ID, "_bad").distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("_bad")).alias("decoded"), F.count_if("_bad").alias("rejected"))


def multi_topic_split(spark: SparkSession, tables: str) -> DataFrame:
    """One job over both topics: records, decoded and rejected per topic."""
    return count_verdicts(both_topics(spark, tables))


def event_id_trace(spark: SparkSession, tables: str) -> DataFrame:
    """The id carried by every decoded task (task_id) and shift event (shift_id), one row per record."""
    event_id = F.when(F.col("topic") == "tasks", F.col("task.task_id")).otherwise(F.col("shift_event.shift_id"))
    return both_topics(spark, tables).where(~F.col("_bad")).select(*RECORD_ID, event_id.alias("id")).distinct()


def print_records(spark: SparkSession, tables: str, label: str = "tasks") -> DataFrame:
    """Each task record as the text line ``[label]: key, value``."""
    r = records(spark, table_path(tables, TASKS), ["key", "value"])
    return r.select("partition", "offset",
                    format_record(label, utf8_text(F.col("key")), utf8_text(F.col("value"))).alias("line"))


def _all_logs(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    logs = [read_log(spark, table_path(tables, name)).select(*RECORD_ID, *columns) for name in RECORD_LOGS]
    return reduce(DataFrame.unionByName, logs)


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: rows that replay a record verbatim, and records that retry an earlier one."""
    # Digests stand for the payloads, so no payload is shuffled; both counts read the one row per record.
    rows = _all_logs(spark, tables, ["key", "value", "timestamp"]).select(
        *RECORD_ID, F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), "timestamp")
    per_record = computed_once(rows.groupBy(*RECORD_ID, "key", "value", "timestamp").agg(F.count(F.lit(1)).alias("copies")))
    replayed = per_record.groupBy("topic").agg(F.sum(F.col("copies") - 1).alias("replayed_rows"))
    # Records of a topic equal in key, value and timestamp (null equal to null) are retries.
    content = F.struct("key", "value", "timestamp")
    retried = (per_record.groupBy("topic", content.alias("c")).agg(F.count(F.lit(1)).alias("n"))
                         .groupBy("topic").agg(F.sum(F.col("n") - 1).alias("retried_records")))
    return replayed.join(retried, "topic").select(
        "topic", F.col("replayed_rows").cast("long"), F.col("retried_records").cast("long"))


def partition_stats(spark: SparkSession, tables: str, offsets_per_bucket: int = 100_000) -> DataFrame:
    """Health figures per topic partition: size, offsets, nulls, times and late records."""
    recs = distinct_records(_all_logs(spark, tables, ["key", "value", "timestamp"])
                            .select(*RECORD_ID, F.col("key").isNull().alias("null_key"),
                                    F.col("value").isNull().alias("null_value"), "timestamp"))
    seen = running_max_before(recs, ["topic", "partition"], "offset",
                              F.floor(F.col("offset") / offsets_per_bucket), "timestamp", "_max_before")
    return seen.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.col("null_key").cast("long")).alias("null_keys"),
        F.sum(F.col("null_value").cast("long")).alias("null_values"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.sum((F.col("timestamp") < F.col("_max_before")).cast("long")).cast("long").alias("late"))


def log_ends(spark: SparkSession, tables: str) -> DataFrame:
    """One more than the highest offset of every topic partition of the record logs."""
    return (_all_logs(spark, tables, []).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far each consumer group's committed position trails the end of each partition."""
    commits = spark.read.parquet(table_path(tables, "offset_commits"))
    committed = commits.groupBy("consumer_group", "topic", "partition").agg(
        F.max("next_offset").alias("committed"))
    ends = log_ends(spark, tables)
    out = committed.join(ends, ["topic", "partition"], "left")
    lag = F.when(F.col("end_offset").isNotNull(), F.greatest(F.col("end_offset") - F.col("committed"), F.lit(0)))
    return out.select("consumer_group", "topic", "partition", "committed", "end_offset", lag.alias("lag"))


def offset_replay(spark: SparkSession, tables: str, group: str = "driver-activity",
                  logs: tuple[str, ...] = (TASKS, SHIFTS)) -> DataFrame:
    """Records the group has still to process: from its committed offsets, else from the start."""
    recs = reduce(DataFrame.unionByName,
                  [read_log(spark, table_path(tables, name)).select(*RECORD_ID) for name in logs])
    commits = spark.read.parquet(table_path(tables, "offset_commits"))
    positions = committed_positions(commits, group)
    return distinct_records(records_to_process(recs, positions)).select(*RECORD_ID)
