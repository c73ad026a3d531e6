"""Jobs over keyed result changelogs: decoding, compaction, tables, feeds and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import lenient_long, utf8_text
from keyflow.operators.decode import decode_count_records_flagged
from keyflow.operators.tables import latest_per_key
from keyflow.session import run_dir
from keyflow.sinks.files import export_json
from keyflow.sources.logs import read_log, records, subscribe, subscribe_pattern, table_path

RESULTS = "result_log"
DRIVER_TABLE_TOPIC = "driver-activity-qstore2-changelog"


def result_records(spark: SparkSession, tables: str) -> DataFrame:
    """Each result record once, with key, value and timestamp."""
    return records(spark, table_path(tables, RESULTS), ["key", "value", "timestamp"])


def decoded_results(recs: DataFrame) -> DataFrame:
    """Result records with 8-byte values decoded; values of another length are left out."""
    f = decode_count_records_flagged(recs)
    return f.where(~F.col("_bad")).select("topic", "partition", "offset", "ts", "key",
                                          F.col("decoded").alias("value"))


def decode_count_records(spark: SparkSession, tables: str) -> DataFrame:
    """Keyed result records: text keys and signed 64-bit big-endian values."""
    return decoded_results(result_records(spark, tables))


def lenient_long_values(spark: SparkSession, tables: str) -> DataFrame:
    """Result values read leniently: wrong forms read as 0, null stays null."""
    r = result_records(spark, tables)
    return r.select("topic", "partition", "offset", utf8_text(F.col("key")).alias("key"),
                    lenient_long(F.col("value")).alias("value"))


def topic_pattern_scan(spark: SparkSession, tables: str, pattern: str = ".*-changelog") -> DataFrame:
    """Keyed 64-bit results from every topic whose whole name matches ``pattern``."""
    d = decoded_results(subscribe_pattern(result_records(spark, tables), pattern))
    return d.select("topic", "partition", "offset", "key", "value")


def changelog_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """The latest record per topic and key, delete markers kept (copies cannot change the pick)."""
    r = (read_log(spark, table_path(tables, RESULTS)).where(F.col("key").isNotNull())
         .select("topic", "partition", "offset", "key", "value", "timestamp"))
    cur = latest_per_key(r, ["topic", "key"], ["value"])
    return cur.select("topic", "key", "value", "partition", "offset", "timestamp")


def table_changes(spark: SparkSession, tables: str, topic: str = DRIVER_TABLE_TOPIC,
                  until: str | None = None) -> DataFrame:
    """Decoded changes of one table topic: key text, position, time and value (null deletes)."""
    r = subscribe(result_records(spark, tables), [topic]).where(F.col("key").isNotNull())
    if until is not None:
        r = r.where(F.col("timestamp") <= F.to_timestamp(F.lit(until)))
    d = decoded_results(r)
    return d.select("key", "partition", "offset", F.col("ts").alias("timestamp"), "value")


def current_table(changes: DataFrame) -> DataFrame:
    """Apply changes: the latest per key, deleted keys dropped."""
    cur = latest_per_key(changes, ["key"], ["value"])
    return cur.where(F.col("value").isNotNull()).select("key", "value")


def table_snapshot(spark: SparkSession, tables: str, instant: str | None = None) -> DataFrame:
    """Every key and value of the driver table as it stood at ``instant`` (default: the end)."""
    return current_table(table_changes(spark, tables, until=instant))


def snapshot_json_export(spark: SparkSession, tables: str) -> DataFrame:
    """The current driver table exported as JSON objects with fields key and value.

    The objects are written as JSON-lines files to a fresh export folder and
    read back from it.
    """
    folder = run_dir(spark, "snapshot-json")
    export_json(table_snapshot(spark, tables), folder)
    return spark.read.text(folder).select(F.col("value").alias("json"))


def change_feed(spark: SparkSession, tables: str, topic: str = DRIVER_TABLE_TOPIC) -> DataFrame:
    """A changelog topic as a feed of upserts and deletes."""
    r = subscribe(result_records(spark, tables), [topic])
    d = decoded_results(r)
    return d.select("partition", "offset", "ts", "key",
                    F.when(F.col("value").isNull(), "delete").otherwise("upsert").alias("op"), "value")


def queue_outbox(spark: SparkSession, tables: str, topics: tuple[str, ...] = (DRIVER_TABLE_TOPIC,),
                 exchange: str = "driver-activity", routing_key: str = "qstore2") -> DataFrame:
    """A topic's records addressed to a message exchange and routing key."""
    r = subscribe(result_records(spark, tables), list(topics))
    return r.select("topic", "partition", "offset", F.lit(exchange).alias("exchange"),
                    F.lit(routing_key).alias("routing_key"), "value")
