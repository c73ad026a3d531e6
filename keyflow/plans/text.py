"""Word-count jobs over the text-line log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_text
from keyflow.operators.decode import encode_keyed_longs
from keyflow.operators.running import running_count, running_max_before, running_sum, time_bucket
from keyflow.operators.words import count_words, occurrences, window_counts
from keyflow.session import run_dir
from keyflow.sinks.files import write_topic
from keyflow.sources.logs import records, table_path

LINES = "line_log"


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each text record once: partition, offset, ts and the decoded line (may be null)."""
    recs = records(spark, table_path(tables, LINES), ["timestamp", "value"])
    return recs.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                       utf8_text(F.col("value")).alias("value"))


def count_words_of(records_df: DataFrame) -> DataFrame:
    """(word, count) over text records given as a DataFrame of the record layout."""
    lines = records_df.select(utf8_text(F.col("value")).alias("value"))
    return count_words(occurrences(lines))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """All-time frequency of every word in the text-line log."""
    return count_words(occurrences(text_lines(spark, tables)))


def word_count_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Word count that also counts the leading empty token a separator split yields."""
    return count_words(occurrences(text_lines(spark, tables), keep_empty=True))


def windowed_word_count(spark: SparkSession, tables: str, length: str = "1 second",
                        slide: str = "500 milliseconds") -> DataFrame:
    """Word frequencies per hopping window (1 s long, every 0.5 s); late records count."""
    occ = occurrences(text_lines(spark, tables), keep=["ts"])
    return window_counts(occ, length, slide)


def tumbling_window_count(spark: SparkSession, tables: str, length: str = "60 seconds") -> DataFrame:
    """Word frequencies per non-overlapping, epoch-aligned window."""
    occ = occurrences(text_lines(spark, tables), keep=["ts"])
    return window_counts(occ, length)


def table_changelog(spark: SparkSession, tables: str, bucket_seconds: int = 300) -> DataFrame:
    """The running count of each word after every occurrence.

    Occurrences are ordered by record time, partition, offset and position in
    the line.  The order is cut into time buckets so a common word is counted
    by many tasks rather than one.
    """
    occ = occurrences(text_lines(spark, tables), keep=["partition", "offset", "ts"], with_pos=True)
    order = [F.col("ts"), F.col("partition"), F.col("offset"), F.col("pos")]
    out = running_count(occ, ["word"], order, time_bucket(F.col("ts"), bucket_seconds))
    return out.select("word", "partition", "offset", F.col("pos").cast("int").alias("pos"), "ts", "count")


def coalesced_updates(spark: SparkSession, tables: str, interval_seconds: int = 1) -> DataFrame:
    """Word-count updates collapsed to the last one per word and commit interval.

    The last update of an interval holds the word's count through the end of
    that interval, so it is the running sum of per-interval counts.
    """
    occ = occurrences(text_lines(spark, tables), keep=["ts"])
    start = F.timestamp_micros(time_bucket(F.col("ts"), interval_seconds) * interval_seconds * 1_000_000)
    per = occ.groupBy("word", start.alias("start")).agg(F.count(F.lit(1)).alias("n"))
    summed = running_sum(per, ["word"], [F.col("start")], time_bucket(F.col("start"), 3600 * interval_seconds), "n", "count")
    return summed.select("word", "start", "count")


def with_watermark(recs: DataFrame, delay_seconds: int = 86400, offsets_per_bucket: int = 100_000) -> DataFrame:
    """Records (``topic``, ``partition``, ``offset``, ``ts``) with ``watermark`` and whether they are ``late``.

    A record's watermark is the greatest timestamp among earlier offsets of its partition, or ``seen`` before them where
    the records have such a column, minus the delay. The record is late when the end of the later of its two hopping windows is at or before it.
    """
    marked = running_max_before(recs, ["topic", "partition"], "offset", F.floor(F.col("offset") / offsets_per_bucket), "ts", "_max_before")
    greatest = F.greatest("_max_before", "seen") if "seen" in recs.columns else F.col("_max_before")
    half = 500_000
    last_end = F.timestamp_micros((F.floor(F.unix_micros("ts") / half) + 2) * half)
    marked = marked.withColumn("watermark", greatest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds)))
    return marked.withColumn("late", F.coalesce(last_end <= F.col("watermark"), F.lit(False))).drop("_max_before", "seen")


def late_records(spark: SparkSession, tables: str, delay_seconds: int = 86400) -> DataFrame:
    """Text records that arrive after their last window has closed under the delay."""
    recs = records(spark, table_path(tables, LINES), ["timestamp"]).withColumnRenamed("timestamp", "ts")
    return with_watermark(recs, delay_seconds).where("late").select("partition", "offset", "ts", "watermark")


def peek_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Rows passing each stage of the word count, gathered as side metrics of one run."""
    recs_obs, lines_obs, tok_obs = Observation("records"), Observation("lines"), Observation("tokens")
    recs = records(spark, table_path(tables, LINES), ["value"]).observe(recs_obs, F.count(F.lit(1)).alias("n"))
    lines = (recs.select(utf8_text(F.col("value")).alias("value"))
                 .where(F.col("value").isNotNull())
                 .observe(lines_obs, F.count(F.lit(1)).alias("n")))
    occ = occurrences(lines).observe(tok_obs, F.count(F.lit(1)).alias("n"))
    words_obs = Observation("words")
    (count_words(occ).observe(words_obs, F.count(F.lit(1)).alias("n"))
        .write.format("noop").mode("overwrite").save())
    rows = [("records", recs_obs.get["n"]), ("lines", lines_obs.get["n"]),
            ("tokens", tok_obs.get["n"]), ("words", words_obs.get["n"])]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def topic_sink_roundtrip(spark: SparkSession, tables: str, topic: str = "word-count-output") -> DataFrame:
    """The final word counts written to an output topic folder and read back as records.

    Keys are the words as UTF-8 bytes and values the counts as 8-byte
    big-endian integers.
    """
    out = run_dir(spark, "word-count-output")
    counts = word_count(spark, tables).select(F.col("word").alias("key"), F.col("count").alias("value"))
    write_topic(encode_keyed_longs(counts, topic), out)
    return spark.read.parquet(out).where(F.col("topic") == topic).select("topic", "key", "value")
