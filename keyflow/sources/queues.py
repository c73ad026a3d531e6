"""Messages landed from a message broker, one row per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.schemas import QUEUE_MESSAGE


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed queue messages."""
    return spark.read.schema(QUEUE_MESSAGE).parquet(path)


def read_queue_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed queue message files."""
    reader = spark.readStream.schema(QUEUE_MESSAGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def from_queues(messages: DataFrame, queues: list[str]) -> DataFrame:
    """Messages of the listed queues (exact, case-sensitive names)."""
    return messages.where(F.col("queue").isin(list(queues)))


def to_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages in a topic's record layout: null key, body bytes, delivery time, byte headers."""
    headers = F.transform("headers", lambda h: F.struct(h["key"].alias("key"),
                                                        F.encode(h["value"], "UTF-8").alias("value")))
    return messages.select("seq", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                           F.encode(F.col("body"), "UTF-8").alias("value"),
                           F.col("ts").alias("timestamp"), headers.alias("headers"))
