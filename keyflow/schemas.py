"""Fixed schemas of the record logs, their payloads and the result shapes."""

from __future__ import annotations

from pyspark.sql import types as T

# The record layout of a message-log source (the same columns Spark's Kafka
# source yields), so landed files and a live subscription are interchangeable.
HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

RECORD_ID = ["topic", "partition", "offset"]

# Landed queue messages: one row per delivery.
QUEUE_MESSAGE = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("body", T.StringType()),
])

OFFSET_COMMIT = T.StructType([
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Decoded task payload, in field order.
TASK = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("team_ids", T.ArrayType(T.StringType())),
    T.StructField("request_id", T.StringType()),
    T.StructField("last_assigned_time", T.TimestampType()),
])

# Decoded shift details (the inner object of a shift event).
SHIFT_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("start_shift", T.TimestampType()),
    T.StructField("end_shift", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("start_shift_lat", T.StringType()),
    T.StructField("start_shift_lng", T.StringType()),
    T.StructField("end_shift_lat", T.StringType()),
    T.StructField("end_shift_lng", T.StringType()),
])

# Decoded shift event (the outer object).
SHIFT_EVENT = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("shift_id", T.LongType()),
    T.StructField("shift", SHIFT_DETAILS),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("request_id", T.StringType()),
])

# A keyed result row: text key, 64-bit value.
KEYED_RESULT = "key string, value bigint"
