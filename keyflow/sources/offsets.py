"""Consumer positions: where a group resumes in each partition, and what it has left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_positions(commits: DataFrame, group: str) -> DataFrame:
    """(topic, partition, next_offset): the greatest committed position of ``group``.

    One row per partition the group has committed on; the table is as small as
    the number of partitions, so it is broadcast to the record scan.
    """
    return (commits.where(F.col("consumer_group") == group)
                   .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))


def records_to_process(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the committed position; partitions without commits start at the beginning."""
    joined = records.join(F.broadcast(positions), ["topic", "partition"], "left")
    return (joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
                  .drop("next_offset"))


def new_positions(processed: DataFrame, group: str) -> DataFrame:
    """Commit rows recording the position after the processed records of each partition."""
    return (processed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
                     .select(F.lit(group).alias("consumer_group"), "topic", "partition", "next_offset",
                             F.current_timestamp().alias("committed_at")))
