"""Jobs over messages landed from the dispatch queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.headers import header_value
from keyflow.operators.decode import decode_json_text
from keyflow.schemas import TASK
from keyflow.sources.logs import table_path
from keyflow.sources.queues import from_queues, read_queue, to_records

QUEUES = "queue_messages"


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_queue(spark, table_path(tables, QUEUES))


def queue_ingest(spark: SparkSession, tables: str, queues: tuple[str, ...] = ("dispatch.tasks",),
                 topic: str = "tasks") -> DataFrame:
    """Messages of the listed queues moved into one topic's record layout."""
    return to_records(from_queues(messages(spark, tables), list(queues)), topic)


def queue_tasks_flagged(spark: SparkSession, tables: str, queue: str = "dispatch.tasks") -> DataFrame:
    """Task-queue messages with their bodies decoded by the task rules and a ``_bad`` flag."""
    m = from_queues(messages(spark, tables), [queue])
    return decode_json_text(m, F.col("body"), TASK, ["seq", "ts", "body"])


def queue_tasks_decoded(spark: SparkSession, tables: str) -> DataFrame:
    """Task messages from the dispatch queue decoded like task records; bad bodies set aside."""
    f = queue_tasks_flagged(spark, tables)
    return f.where(~F.col("_bad")).select("seq", "ts", *TASK.fieldNames())


def header_to_key(spark: SparkSession, tables: str, name: str = "driver") -> DataFrame:
    """Each message keyed by the value of its last header called ``name``."""
    m = messages(spark, tables)
    return m.select("seq", header_value(F.col("headers"), name).alias("key"), "body")


def header_to_value(spark: SparkSession, tables: str, name: str = "message_id") -> DataFrame:
    """Each message's value taken from its last header called ``name``."""
    m = messages(spark, tables)
    return m.select("seq", header_value(F.col("headers"), name).alias("value"))
