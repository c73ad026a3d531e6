"""Reports that a dispatch team keeps: task histories, merchant usage, audits of the driver table and its lag, and word trends."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import line_words
from keyflow.operators.compare import differences
from keyflow.operators.running import BUCKET_SECONDS, previous_row, time_bucket
from keyflow.operators.udf import flat_map_lines
from keyflow.operators.words import occurrences
from keyflow.plans.drivers import active_drivers, decoded_shifts, decoded_tasks
from keyflow.plans.results import table_snapshot
from keyflow.plans.tables import TASKS, table_updates
from keyflow.plans.text import text_lines
from keyflow.session import computed_once
from keyflow.sources.logs import read_log, subscribe, table_path
from keyflow.sources.offsets import committed_positions


def driver_table_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every difference between the published driver table and one recomputed from the task and shift logs."""
    found = differences(table_snapshot(spark, tables), active_drivers(spark, tables))
    return found.select("key", F.col("left").alias("published"), F.col("right").alias("expected"))


def driver_activity_lag(spark: SparkSession, tables: str, group: str = "driver-activity") -> DataFrame:
    """How far the driver table trails each partition of its logs, in records and in time."""
    logs = (("task_log", "tasks"), ("shift_log", "shifts"))
    recs = reduce(DataFrame.unionByName, (subscribe(read_log(spark, table_path(tables, name)).select("topic", "partition", "offset", "timestamp"), [topic]) for name, topic in logs))
    positions = committed_positions(spark.read.parquet(table_path(tables, "offset_commits")), group)
    # One position per partition of the logs.
    placed = recs.distinct().join(F.broadcast(positions), ["topic", "partition"], "left")
    applied = F.coalesce(F.col("offset") < F.col("next_offset"), F.lit(False))
    return placed.groupBy("topic", "partition").agg(
        F.max("next_offset").alias("position"), F.count_if(~applied).alias("pending"), F.max(F.when(applied, F.col("timestamp"))).alias("applied_ts"), F.max("timestamp").alias("log_ts"))


def versions(updates: DataFrame, fields: list[str], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The spells during which each key kept the same ``fields``: ``key``, ``valid_from``, ``valid_to`` and the fields.

    ``updates`` holds ``key, timestamp, partition, offset, deleted`` and the fields. Of a key's updates at one instant the last counts. A
    deleted key has no version until its next update; the current version has no ``valid_to``.
    """
    held = F.struct("deleted", *fields)
    instants = updates.groupBy("key", "timestamp").agg(F.max_by(held, F.struct("partition", "offset")).alias("held"))
    bucket = time_bucket(F.col("timestamp"), bucket_seconds)
    changes = previous_row(instants, ["key"], ["timestamp"], bucket, ["held"], out="before").where("before is null or not (before.held <=> held)").drop("before")
    # A change ends the version before it; the last change of a key has begun the current one.
    steps = previous_row(changes, ["key"], ["timestamp"], bucket, ["timestamp", "held"], out="before")
    ended = steps.where("before is not null").select("key", F.col("before.timestamp").alias("valid_from"), F.col("timestamp").alias("valid_to"), "before.held")
    last = changes.groupBy("key").agg(F.max("timestamp").alias("valid_from"), F.max_by("held", "timestamp").alias("held"))
    both = ended.unionByName(last, allowMissingColumns=True).where("not held.deleted")
    return both.select("key", "valid_from", "valid_to", *(F.col(f"held.{f}").alias(f) for f in fields))


def task_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which driver held each task in which status, and from when to when."""
    return versions(table_updates(read_log(spark, table_path(tables, TASKS)), ("user_id", "status")), ["user_id", "status"])


def merchant_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Tasks handled, drivers seen and shifts reported per merchant, by day and in total (``day`` is null).

    Distinct ids of all kinds are counted in one pass over rows that name a kind and an id.
    """
    merchant, day = F.coalesce("merchant_id", F.lit(0)).alias("merchant_id"), F.to_date("ts").alias("day")

    def ids(**kinds):
        return F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("id")) for kind, value in kinds.items())))

    tasks = decoded_tasks(spark, tables, dedupe=False).select(merchant, day, ids(task=F.col("task_id"), driver=F.col("user_id")))
    shifts = decoded_shifts(spark, tables, dedupe=False).select(merchant, day, ids(shift=F.nullif("shift_id", F.lit(0)), driver=F.col("shift.user_id")))
    seen = computed_once(tasks.union(shifts).distinct())
    total = seen.select("merchant_id", F.lit(None).cast("date").alias("day"), "kind", "id").distinct()
    counted = [F.count_if((F.col("kind") == kind) & F.col("id").isNotNull()).alias(f"{kind}s") for kind in ("task", "driver", "shift")]
    return seen.groupBy("merchant_id", "day").agg(*counted).union(total.groupBy("merchant_id", "day").agg(*counted))


def trending_words(spark: SparkSession, tables: str, most: int = 20) -> DataFrame:
    """The words that rise most from one day to the next."""
    daily = occurrences(text_lines(spark, tables).withColumn("day", F.to_date("ts")), keep=["day"]).groupBy("day", "word").agg(F.count("*").alias("n"))
    # A day's count stands against the next day's, so no day is joined with another.
    both = F.array(F.struct("day", F.col("n").alias("count"), F.lit(0).alias("previous")),
                   F.struct(F.date_add("day", 1).alias("day"), F.lit(0).alias("count"), F.col("n").alias("previous")))
    per_day = computed_once(daily.select("word", F.inline(both)).groupBy("day", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous")))
    followed = per_day.groupBy("day").agg(F.sum("previous").alias("before")).where("before > 0").select("day")
    rising = per_day.where("count > previous").join(followed, "day", "left_semi")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc(F.col("count") - F.col("previous")), "word"))
    return rising.withColumn("rank", rank).where(F.col("rank") <= most).select("day", "rank", "word", "count", "previous")


def word_pair_scores(spark: SparkSession, tables: str, pairs_of: Callable[[str], Iterator[tuple[str, str]]] | None = None) -> DataFrame:
    """How much more often than by chance each word follows another.

    The score is the base-2 logarithm of how often a pair occurs against how often its words would meet by chance.
    ``pairs_of`` may yield other pairs of a line than its neighbouring words.
    """
    lines = text_lines(spark, tables).where("value is not null")
    if pairs_of is None:
        words = line_words(F.col("value"))
        follows = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
        pairs = lines.select(F.inline(follows))
    else:
        pairs = flat_map_lines(lines, pairs_of, "value", "first string, second string").select("first", "second")
    counts = computed_once(pairs.groupBy("first", "second").agg(F.count("*").alias("count")))
    firsts, seconds = (counts.groupBy(word).agg(F.sum("count").alias(f"{word}_count")) for word in ("first", "second"))
    every = counts.agg(F.sum("count")).scalar()
    chance = F.col("first_count").cast("double") * F.col("second_count")
    return counts.join(firsts, "first").join(seconds, "second").select("first", "second", "count", F.log2(F.col("count") * every.cast("double") / chance).alias("score"))
