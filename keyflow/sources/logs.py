"""Record logs: batch and streaming reads, subscriptions and record identity.

A record log is a table in the layout of :data:`keyflow.schemas.RECORD`.  Landed
files may hold the same record more than once (a verbatim copy at the same
topic, partition and offset); :func:`distinct_records` keeps one of each, so
every job counts a record once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.schemas import RECORD, RECORD_ID


def conform(df: DataFrame) -> DataFrame:
    """Project any record-log input onto the fixed record schema."""
    cols = []
    for field in RECORD.fields:
        name = field.name
        if name not in df.columns and name == "timestamp_type" and "timestampType" in df.columns:
            cols.append(F.col("timestampType").cast(field.dataType).alias(name))
        else:
            cols.append(F.col(name).cast(field.dataType).alias(name))
    return df.select(*cols)


def read_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Batch read of record logs stored as Parquet (files or folders) as one input."""
    return conform(spark.read.schema(RECORD).parquet(*paths))


def read_log_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of a record log folder."""
    reader = spark.readStream.schema(RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(folder))


def read_kafka(spark: SparkSession, servers: str, topics: list[str] | None = None,
               pattern: str | None = None, streaming: bool = True,
               starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Read a live Kafka subscription (needs the Kafka connector on the classpath).

    ``topics`` subscribes by name, ``pattern`` by a regular expression over the
    whole topic name.  Offsets start at the earliest record unless the query's
    checkpoint already holds positions.
    """
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers)
    if pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return conform(reader.load())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: drop verbatim copies of the same (topic, partition, offset).

    Copies of a record are equal in every column, so a distinct over the
    projected columns removes them; it runs as a hash aggregate with a
    map-side pass, which drops copies before the shuffle.
    """
    return df.distinct()


def records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Each record of a log once, with its identity and the named columns only.

    Projecting before the de-duplication keeps the scan pruned to the columns
    a job reads.
    """
    keep = list(RECORD_ID) + [c for c in columns if c not in RECORD_ID]
    return distinct_records(read_log(spark, path).select(*keep))


def subscribe(df: DataFrame, topics: list[str]) -> DataFrame:
    """Keep the records of the listed topics (exact, case-sensitive names)."""
    return df.where(F.col("topic").isin(list(topics)))


def subscribe_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Keep the records whose whole topic name matches ``pattern``."""
    anchored = f"^(?:{pattern})$"
    return df.where(F.col("topic").rlike(anchored))


def record_order(ts: str = "ts") -> list[Column]:
    """The event order of records: record time, then partition, then offset."""
    return [F.col(ts), F.col("partition"), F.col("offset")]


def land_log(df: DataFrame, folder: str, files: int = 4) -> str:
    """Append records to a landed-log folder as Parquet files, one folder per topic.

    Records are range-partitioned by (topic, partition, offset) so each file
    holds a contiguous stretch of each partition, as a log segment would.
    """
    (df.repartitionByRange(files, "topic", "partition", "offset")
       .write.mode("append").partitionBy("topic").parquet(folder))
    return folder


def table_path(tables: str, name: str) -> str:
    """Path of a named table inside a tables folder."""
    return os.path.join(tables, f"{name}.parquet")
