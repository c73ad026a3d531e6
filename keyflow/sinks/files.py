"""File sinks: JSON exports, outbox folders and record-log envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_json(df: DataFrame, folder: str) -> str:
    """Write rows as JSON lines files into the new folder ``folder``."""
    df.write.json(folder)
    return folder


def append_parquet(df: DataFrame, folder: str) -> str:
    """Append rows to a Parquet folder (an outbox, a feed or a topic's record store)."""
    df.write.mode("append").parquet(folder)
    return folder


def write_topic(records: DataFrame, folder: str) -> str:
    """Append keyed records to a record-log folder, one sub-folder per topic."""
    records.write.mode("append").partitionBy("topic").parquet(folder)
    return folder


def write_kafka(records: DataFrame, servers: str, options: dict | None = None) -> None:
    """Write keyed records (``topic``, ``key``, ``value`` bytes) to Kafka (needs the Kafka connector)."""
    w = records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
