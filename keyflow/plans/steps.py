"""Single steps of the jobs, each run on its own over the logs.

These are the building blocks the end-to-end jobs are made of (re-keying,
mapping, splitting, flags, latest values), exposed so each can be run and
checked by itself on whole tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_text
from keyflow.functions.records import format_record
from keyflow.functions.shifts import active_flag as gate
from keyflow.functions.text import lowercase, words, words_keep_empty
from keyflow.operators.decode import accepted, decode_shifts_flagged
from keyflow.plans.drivers import (
    active_drivers_change_feed, decoded_shifts, decoded_tasks, shift_events, task_events)
from keyflow.plans.text import text_lines
from keyflow.schemas import SHIFT_EVENT
from keyflow.sources.logs import records, table_path


def decode_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Shift records decoded to typed rows: position, time, key and the six event fields."""
    recs = records(spark, table_path(tables, "shift_log"), ["key", "value", "timestamp"])
    return accepted(decode_shifts_flagged(recs), SHIFT_EVENT.fieldNames())


def map_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each text record with its value replaced by the lower-cased line; the key is kept."""
    lines = records(spark, table_path(tables, "line_log"), ["key", "value"])
    return lines.select("partition", "offset", utf8_text(F.col("key")).alias("key"),
                        lowercase(utf8_text(F.col("value"))).alias("value"))


def flat_map_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each word of each line as its own record under the line's key, with its position."""
    lines = records(spark, table_path(tables, "line_log"), ["key", "value"])
    v = lowercase(utf8_text(F.col("value")))
    return lines.select("partition", "offset", utf8_text(F.col("key")).alias("key"),
                        F.posexplode(words(v)).alias("pos", "value"))


def select_key(spark: SparkSession, tables: str) -> DataFrame:
    """Word occurrences re-keyed by the word itself (no repartition is forced)."""
    lines = text_lines(spark, tables)
    return lines.select("partition", "offset", F.posexplode(words(lowercase(F.col("value")))).alias("pos", "key"))


def map_key_value(spark: SparkSession, tables: str) -> DataFrame:
    """Task records re-keyed to (driver, task id)."""
    t = decoded_tasks(spark, tables)
    return t.select("partition", "offset", F.col("user_id").alias("key"), F.col("task_id").alias("value"), "ts")


def rekey_nested_field(spark: SparkSession, tables: str) -> DataFrame:
    """Shift events re-keyed by the nested ``shift.user_id``."""
    s = decoded_shifts(spark, tables)
    return s.select("partition", "offset", F.col("shift.user_id").alias("key"), "shift_id", "ts")


def drop_null_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Task events keyed by driver, with null keys removed before any grouping or join."""
    return task_events(spark, tables).select(F.col("driver").alias("key"), "task_id", "ts", "partition", "offset")


def filter_active_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """The shift events whose shift is active at their own record time."""
    s = shift_events(spark, tables)
    return s.where(F.col("active")).select("partition", "offset", F.col("driver").alias("key"), "ts")


def active_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Each shift event's activity as the value 1 or 0 under its driver."""
    s = shift_events(spark, tables)
    return s.select("partition", "offset", F.col("driver").alias("key"), "ts", gate(F.col("active")).alias("value"))


def count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Records per driver key over all time (task events)."""
    t = task_events(spark, tables)
    return t.groupBy(F.col("driver").alias("key")).agg(F.count(F.lit(1)).alias("value"))


def group_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Task events brought together per driver: size and span of each group.

    A group is summarised rather than listed, so a hot driver never has to fit
    in one row.
    """
    t = task_events(spark, tables)
    return t.groupBy(F.col("driver").alias("key")).agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def latest_with_tombstone(spark: SparkSession, tables: str) -> DataFrame:
    """The newest value per driver of the flagship's updates, where a 0 deletes the key."""
    feed = active_drivers_change_feed(spark, tables)
    v = F.coalesce(F.col("value"), F.lit(0))
    last = feed.groupBy("key").agg(F.max_by(v, F.struct("ts", "partition", "offset")).alias("value"))
    return last.where(F.col("value") != 0)


def lowercase_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each decoded line lower-cased with Unicode rules."""
    lines = text_lines(spark, tables)
    return lines.select("partition", "offset", lowercase(F.col("value")).alias("value"))


def tokenize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's words, and its tokens as a separator split would give them."""
    lines = text_lines(spark, tables).where(F.col("value").isNotNull())
    low = lowercase(F.col("value"))
    return lines.select("partition", "offset", words(low).alias("words"), words_keep_empty(low).alias("tokens"))


def parse_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """The parsed shift start and end of every shift event (ISO-8601 text or epoch ms)."""
    s = decoded_shifts(spark, tables).where(F.col("shift").isNotNull())
    return s.select("partition", "offset", F.col("shift.start_shift").alias("start_shift"),
                    F.col("shift.end_shift").alias("end_shift"), F.col("shift.created_at").alias("created_at"))


def compare_to_clock(spark: SparkSession, tables: str, clock: datetime | None = None) -> DataFrame:
    """Where each shift's start and end lie against a clock, by default the processing time: -1 before, 0 at, 1 after."""
    s = shift_events(spark, tables)
    now = F.current_timestamp() if clock is None else F.lit(clock)

    def place(c):
        return F.when(c < now, -1).when(c == now, 0).when(c > now, 1)
    return s.select("partition", "offset", F.col("driver").alias("key"),
                    place(F.col("start_shift")).alias("start_vs_now"), place(F.col("end_shift")).alias("end_vs_now"))


def format_records(spark: SparkSession, tables: str) -> DataFrame:
    """Each shift record as the text line ``[shifts]: key, value``."""
    r = records(spark, table_path(tables, "shift_log"), ["key", "value"])
    return r.select("partition", "offset",
                    format_record("shifts", utf8_text(F.col("key")), utf8_text(F.col("value"))).alias("line"))
