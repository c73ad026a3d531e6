"""Shared test helpers: building record-log rows and comparing result sets."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd

from keyflow.schemas import RECORD

LOGS = ["task_log", "shift_log", "line_log", "result_log", "queue_messages", "offset_commits"]


def t(seconds: float) -> dt.datetime:
    """A record time: ``seconds`` after 2026-03-02 00:00 UTC (naive, in the UTC session zone)."""
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


def rec(topic, partition, offset, ts, key=None, value=None, headers=None):
    """One record-log row; ``value`` may be a dict (written as JSON), text or bytes."""
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    return (key, value, topic, partition, offset, ts, 0, headers or [])


def log_df(spark, rows):
    return spark.createDataFrame(rows, RECORD)


def write_tables(spark, tables: dict) -> str:
    """Write named DataFrames as ``<name>.parquet`` into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="keyflow-t-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LOGS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/**' " if os.path.isdir(path)
                        else f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm_value(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is pd.NA:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, float):
        # Logarithms may differ in the last digits.
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    cols = list(expected.columns)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
