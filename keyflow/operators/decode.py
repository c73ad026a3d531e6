"""Decoding jobs: record bytes to typed rows, with rejected records set aside.

Each decoder parses the payload once and yields a ``_bad`` flag next to the
typed fields.  :func:`split_decoded` turns that into the accepted rows and a
quarantine of rejects (``topic, partition, offset, ts, reason, value``), so a
bad record never stops a job and every record lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.codecs import is_long_bytes, long_from_bytes, long_to_bytes, utf8_text
from keyflow.functions.jsonfields import is_one_value, parse_raw, typed_fields
from keyflow.schemas import SHIFT_EVENT, TASK

# Long fields of a shift event that read as 0 when missing or null.
SHIFT_ZERO_FIELDS = ("merchant_id", "shift_id", "id", "device_id")

REJECT_COLUMNS = ["topic", "partition", "offset", "ts", "reason", "value"]


def decode_json_text(df: DataFrame, text: Column, schema: T.StructType,
                     keep: list[str], zero_if_null: tuple[str, ...] = ()) -> DataFrame:
    """Decode a JSON text column against a fixed schema.

    Keeps the ``keep`` columns, adds the typed fields and a ``_bad`` flag that
    is true when the text is null, is anything but one JSON object, or any
    field breaks its rule.  The payload is parsed once per row.
    """
    # The parse sits inside a one-element generator so that Catalyst cannot copy
    # the parser into the filters that later split accepted rows from rejects.
    parsed = df.select(*keep, (~is_one_value(text)).alias("_other"),
                       F.explode(F.array(parse_raw(text, schema))).alias("_raw"))
    cols, bad = typed_fields(F.col("_raw"), schema, zero_if_null)
    rejected = (F.col("_other") | F.col("_raw").isNull()
                | F.col("_raw")["_corrupt_record"].isNotNull() | bad)
    return parsed.select(*keep, F.coalesce(rejected, F.lit(False)).alias("_bad"), *cols)


def _decode_json(records: DataFrame, schema: T.StructType, zero_if_null=()) -> DataFrame:
    base = records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                          utf8_text(F.col("key")).alias("key"), "value")
    return decode_json_text(base, utf8_text(F.col("value")), schema,
                            ["topic", "partition", "offset", "ts", "key", "value"], zero_if_null)


def decode_tasks_flagged(records: DataFrame) -> DataFrame:
    """Task records with typed fields and a ``_bad`` flag."""
    return _decode_json(records, TASK)


def decode_shifts_flagged(records: DataFrame) -> DataFrame:
    """Shift records with typed fields and a ``_bad`` flag."""
    return _decode_json(records, SHIFT_EVENT, SHIFT_ZERO_FIELDS)


def accepted(flagged: DataFrame, fields: list[str]) -> DataFrame:
    """The accepted rows: partition, offset, ts, key and the payload fields."""
    return flagged.where(~F.col("_bad")).select("partition", "offset", "ts", "key", *fields)


def reject_columns() -> list[Column]:
    """What the quarantine keeps of a rejected record."""
    reason = F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("malformed"))
    return [reason.alias(c) if c == "reason" else F.col(c) for c in REJECT_COLUMNS]


def rejects(flagged: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected record, with its position and reason."""
    return flagged.where(F.col("_bad")).select(*reject_columns())


def decode_both_flagged(records: DataFrame) -> DataFrame:
    """Task and shift records of one input, each read by its own topic's decoder.

    The typed fields are in the structs ``task`` and ``shift_event``; the one of the other topic holds nothing.
    """
    keep = ["topic", "partition", "offset", "ts", "key", "value"]
    base = records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), utf8_text(F.col("key")).alias("key"), "value")
    text, is_task = utf8_text(F.col("value")), F.col("topic") == "tasks"
    tasks = decode_json_text(base, F.when(is_task, text), TASK, keep).select(
        *keep, F.struct(*TASK.fieldNames()).alias("task"), F.col("_bad").alias("_bad_task"))
    both = decode_json_text(tasks, F.when(~is_task, text), SHIFT_EVENT, [*keep, "task", "_bad_task"], SHIFT_ZERO_FIELDS)
    return both.select(*keep, "task", F.struct(*SHIFT_EVENT.fieldNames()).alias("shift_event"),
                       F.when(is_task, F.col("_bad_task")).otherwise(F.col("_bad")).alias("_bad"))


def decode_tasks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted task rows, rejects) for task records."""
    flagged = decode_tasks_flagged(records)
    return accepted(flagged, TASK.fieldNames()), rejects(flagged)


def decode_shifts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted shift rows, rejects) for shift records."""
    flagged = decode_shifts_flagged(records)
    return accepted(flagged, SHIFT_EVENT.fieldNames()), rejects(flagged)


def decode_text_records(records: DataFrame) -> DataFrame:
    """Key and value bytes of text records as strings; nothing is trimmed."""
    return records.select("partition", "offset", F.col("timestamp").alias("ts"),
                          utf8_text(F.col("key")).alias("key"),
                          utf8_text(F.col("value")).alias("value"))


def decode_count_records_flagged(records: DataFrame) -> DataFrame:
    """Keyed result records with a decoded 64-bit value and a ``_bad`` flag."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        utf8_text(F.col("key")).alias("key"),
        long_from_bytes(F.col("value")).alias("decoded"), "value",
        (F.col("value").isNotNull() & ~is_long_bytes(F.col("value"))).alias("_bad"))


def decode_count_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded keyed results, rejects) where a value of the wrong length is rejected."""
    flagged = decode_count_records_flagged(records)
    good = flagged.where(~F.col("_bad")).select(
        "topic", "partition", "offset", "ts", "key", F.col("decoded").alias("value"))
    return good, rejects(flagged)


def encode_tasks_json(tasks: DataFrame) -> DataFrame:
    """Decoded task rows back to JSON text: all seven fields, nulls written, UTC ms times."""
    payload = F.struct(*[F.col(f) for f in TASK.fieldNames()])
    return tasks.select("partition", "offset", F.to_json(payload, {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
        "timeZone": "UTC",
    }).alias("json"))


def encode_keyed_longs(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    """Keyed results as records of a topic: UTF-8 key bytes and 8-byte big-endian values."""
    return df.select(F.lit(topic).alias("topic"), F.encode(F.col(key), "UTF-8").alias("key"),
                     long_to_bytes(F.col(value)).alias("value"))
