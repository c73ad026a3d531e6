"""Properties: codecs round-trip, tokenizing matches a plain-Python splitter, the fold matches a step-by-step fold."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.codecs import long_from_bytes, long_to_bytes, utf8_bytes, utf8_text
from keyflow.functions.text import line_words
from keyflow.operators.decode import decode_tasks, encode_tasks_json
from keyflow.operators.tables import fold_zero_deletes
from keyflow.plans import text
from keyflow.sources.logs import distinct_records

from helpers import log_df, rec, t

SETTINGS = settings(max_examples=10, deadline=None)


@SETTINGS
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=30))
def test_long_codec_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    back = df.select(long_from_bytes(long_to_bytes(F.col("v"))).alias("b")).collect()
    assert [r.b for r in back] == values


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ_9 .,'é¿ß\t\n-İ")), max_size=12), min_size=1, max_size=20))
def test_words_match_python_splitter(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [list(r.w) for r in df.select(line_words(F.col("line")).alias("w")).collect()]
    want = [re.findall(r"[A-Za-z0-9_]+", s.lower()) for s in lines]
    assert got == want


@SETTINGS
@given(st.lists(st.text(max_size=8), min_size=1, max_size=10))
def test_utf8_round_trip(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    back = df.select(utf8_text(utf8_bytes(F.col("s"))).alias("b")).collect()
    assert [r.b for r in back] == texts


def step_fold(values):
    state = None
    for v in values:
        if state is None:
            state = v
        elif v == 0:
            state = None
        else:
            state = v
    return state


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2), st.sampled_from([0, 0, 1, 3])), min_size=1,
                max_size=25))
def test_fold_matches_step_by_step(spark, events):
    rows = [("k", t(ts), p, i, v) for i, (ts, p, v) in enumerate(events)]
    ordered = [v for (_, _, _, _, v) in sorted(rows, key=lambda r: (r[1], r[2], r[3]))]
    ev = spark.createDataFrame(rows, "key string, ts timestamp, partition int, offset bigint, v bigint")
    got = {r.key: r.value for r in fold_zero_deletes(ev, bucket_seconds=2).collect()}
    assert got.get("k") == step_fold(ordered)


def test_encoded_tasks_decode_to_the_same_values(spark, tiny):
    from keyflow.sources.logs import records, table_path
    recs = records(spark, table_path(tiny, "task_log"), ["key", "value", "timestamp"])
    good, _ = decode_tasks(recs)
    enc = encode_tasks_json(good)
    back = enc.select(F.lit("tasks").alias("topic"), "partition", "offset", F.lit(None).cast("binary").alias("key"),
                      F.encode("json", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    again, rejected = decode_tasks(back)
    assert rejected.count() == 0
    cols = ["partition", "offset", "task_id", "merchant_id", "user_id", "status", "team_ids", "request_id",
            "last_assigned_time"]
    trunc = F.date_trunc("millisecond", F.col("last_assigned_time")).alias("last_assigned_time")
    a = good.select(*cols[:-1], trunc)
    b = again.select(*cols[:-1], trunc)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioning_does_not_change_word_counts(spark, tiny):
    base = text.word_count(spark, tiny).toPandas().sort_values("word").reset_index(drop=True)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            other = text.word_count(spark, tiny).toPandas().sort_values("word").reset_index(drop=True)
            assert base.equals(other)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_copies_are_counted_once(spark):
    # Made-up text records for this test, one of them copied verbatim.
    rows = [rec("q-in5", 0, 0, t(0), None, "a b a"), rec("q-in5", 0, 0, t(0), None, "a b a"),
            rec("q-in5", 0, 1, t(0), None, "a b a")]
    counts = {r.word: r["count"] for r in text.count_words_of(distinct_records(log_df(spark, rows))).collect()}
    assert counts == {"a": 4, "b": 2}
