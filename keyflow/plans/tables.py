"""The task log read as a table keyed by record key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_text
from keyflow.operators.decode import decode_tasks_flagged
from keyflow.operators.tables import count_current_by_group, latest_per_key, regroup_deltas, with_previous
from keyflow.sources.logs import read_log, table_path

TASKS = "task_log"


def table_latest_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Latest record per task key; a null value deletes the key; values stay raw bytes.

    Picking the latest record is unaffected by copies, so none are dropped first.
    """
    recs = read_log(spark, table_path(tables, TASKS)).select("partition", "offset", "key", "value", "timestamp")
    keyed = recs.where(F.col("key").isNotNull()).withColumn("key", utf8_text(F.col("key")))
    cur = latest_per_key(keyed, ["key"], ["value"])
    return cur.where(F.col("value").isNotNull()).select("key", "value")


def table_updates(recs: DataFrame, fields: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Task records usable as table updates: key text, position, the named fields and the delete flag.

    Records with a null key are ignored, and records whose non-null value is
    rejected by the task decoder change nothing.  Payloads are decoded as
    stored; callers that need each record once drop copies on these narrow rows.
    """
    keyed = recs.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key", "value", "timestamp")
    usable = decode_tasks_flagged(keyed).where(F.col("value").isNull() | ~F.col("_bad"))
    return usable.select("key", "partition", "offset", F.col("ts").alias("timestamp"), *fields,
                         F.col("value").isNull().alias("deleted"))


def task_table_log(spark: SparkSession, tables: str) -> DataFrame:
    """The updates of the task table (see :func:`table_updates`)."""
    return table_updates(read_log(spark, table_path(tables, TASKS)))


def table_aggregate_retract(spark: SparkSession, tables: str) -> DataFrame:
    """Tasks currently assigned to each driver; reassignment and deletion retract them."""
    cur = latest_per_key(task_table_log(spark, tables), ["key"], ["user_id", "deleted"])
    return count_current_by_group(cur, "user_id")


def table_regroup_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Per task record: -1 for the driver it leaves, +1 for the driver it joins."""
    out = regroup_deltas(task_table_log(spark, tables).distinct(), "user_id")
    return out.select("partition", "offset", "grp", F.col("delta").cast("int"))


def task_reassignments(spark: SparkSession, tables: str) -> DataFrame:
    """Every update that moves a task from one driver to another, with both drivers and its time.

    A task's records are taken in the order of the task table; a move is a
    record whose driver differs from the one of the key's previous, not
    deleted, row.  Deletions and unassignments are not moves.
    """
    with_prev = with_previous(task_table_log(spark, tables).distinct(), ["user_id", "deleted"])
    moved = with_prev.where(~F.col("deleted") & F.col("user_id").isNotNull() & F.col("_prev").isNotNull()
                            & ~F.col("_prev.deleted") & F.col("_prev.user_id").isNotNull()
                            & (F.col("_prev.user_id") != F.col("user_id")))
    return moved.select("key", "partition", "offset", F.col("timestamp").alias("ts"),
                        F.col("_prev.user_id").alias("from_driver"), F.col("user_id").alias("to_driver"))
