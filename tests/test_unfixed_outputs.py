"""Jobs whose output has no exact reference: checked against brute force, accuracy bounds or laws."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from keyflow.plans import custom, drivers, text
from keyflow.sources.logs import read_log, table_path


def test_approx_distinct_within_bounds(spark, tiny, odd):
    for tables in (tiny, odd):
        exact = {r.key: r.value for r in drivers.distinct_tasks_per_driver(spark, tables).collect()}
        est = {r.key: r.value for r in drivers.approx_distinct_tasks_per_driver(spark, tables).collect()}
        assert set(est) == set(exact)
        close = [abs(est[k] - v) <= 0.05 * v for k, v in exact.items()]
        assert sum(close) >= 0.95 * len(close)
        assert all(abs(est[k] - v) <= 0.10 * v for k, v in exact.items() if v <= 100)
        assert all(e >= 1 for e in est.values())


def java_like_split(line):
    parts = re.split(r"[^A-Za-z0-9_]+", line.lower())
    if parts == [""]:
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_custom_flat_mapper_matches_plain_python(spark, tiny):
    out = custom.custom_flat_mapper(spark, tiny).toPandas()
    recs = read_log(spark, table_path(tiny, "line_log")).select("partition", "offset", "value").distinct().collect()
    want = sorted((r.partition, r.offset, i, tok) for r in recs if r.value is not None
                  for i, tok in enumerate(java_like_split(bytes(r.value).decode("utf-8", "replace"))))
    got = sorted(zip(out["partition"], out["offset"], out["pos"], out["token"]))
    assert got == want


def test_flat_mapper_agrees_with_keep_empty_counts(spark, tiny):
    tokens = custom.custom_flat_mapper(spark, tiny).groupBy(F.col("token").alias("word")).count()
    keep = text.word_count_keep_empty(spark, tiny)
    assert tokens.exceptAll(keep).count() == 0 and keep.exceptAll(tokens).count() == 0


def test_wall_clock_flagship_is_a_subset_of_drivers_with_tasks(spark, tiny):
    wall = {r.key: r.value for r in drivers.active_drivers_wall_clock(spark, tiny).collect()}
    exact = {r.key: r.value for r in drivers.distinct_tasks_per_driver(spark, tiny).collect()}
    assert all(k in exact and 0 < v <= exact[k] for k, v in wall.items())
