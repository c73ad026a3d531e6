"""User-supplied logic on keyed records: maps, filters, join combiners and flat maps.

Native ``Column`` expressions are the fast path and are used as they are.  A
Python function is the fallback: it receives pandas Series (one Arrow batch at
a time) and returns a Series, so it runs vectorized on the executors rather
than once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import ship_package

UserFn = Callable[..., pd.Series]


def _apply(df: DataFrame, fn: Column | UserFn, args: list[str], return_type: T.DataType | str) -> Column:
    if isinstance(fn, Column):
        return fn
    ship_package(df.sparkSession)
    return F.pandas_udf(fn, return_type)(*[F.col(a) for a in args])


def map_values(df: DataFrame, fn: Column | UserFn, args: list[str], return_type: T.DataType | str,
               out: str = "value") -> DataFrame:
    """Replace (or add) ``out`` with user logic over ``args``; the key is kept."""
    return df.withColumn(out, _apply(df, fn, args, return_type))


def map_key(df: DataFrame, fn: Column | UserFn, args: list[str], return_type: T.DataType | str = "string",
            out: str = "key") -> DataFrame:
    """Replace the key with user logic over ``args``."""
    return df.withColumn(out, _apply(df, fn, args, return_type))


def filter_records(df: DataFrame, pred: Column | UserFn, args: list[str]) -> DataFrame:
    """Keep the records for which the user predicate holds (null counts as false)."""
    flag = _apply(df, pred, args, T.BooleanType())
    return df.where(F.coalesce(flag, F.lit(False)))


def join_combine(left: DataFrame, right: DataFrame, on: list[str], combiner: Column | UserFn,
                 args: list[str], return_type: T.DataType | str, out: str = "value") -> DataFrame:
    """Inner equi-join on ``on`` and combine the two sides' values with user logic."""
    joined = left.join(right, on=on, how="inner")
    return joined.withColumn(out, _apply(joined, combiner, args, return_type))


def flat_map_values(df: DataFrame, fn: Column | UserFn, args: list[str], element_type: T.DataType | str,
                    out: str = "value", with_pos: bool = False) -> DataFrame:
    """Emit zero or more records per input under the same key.

    ``fn`` returns, per input row, an array (a Column) or a list (a Python
    function returning a Series of lists); each element becomes a row.
    """
    elem = T._parse_datatype_string(element_type) if isinstance(element_type, str) else element_type
    arr = _apply(df, fn, args, T.ArrayType(elem))
    keep = [c for c in df.columns if c != out]
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", out))
    return df.select(*keep, F.explode(arr).alias(out))


def line_function(fn: Callable[..., Iterator[tuple]], return_type: str):
    """A function that yields rows for its arguments, as a table function."""
    class Rows:
        def eval(self, *args):
            yield from fn(*args)

    return F.udtf(Rows, returnType=return_type)


def register_line_function(spark: SparkSession, name: str, fn: Callable[..., Iterator[tuple]], return_type: str) -> None:
    """Make a function that yields rows callable from SQL: ``SELECT ... FROM lines, LATERAL name(line)``."""
    ship_package(spark)
    spark.udtf.register(name, line_function(fn, return_type))


def flat_map_lines(df: DataFrame, fn: Callable[..., Iterator[tuple]], arg: str, return_type: str) -> DataFrame:
    """Each row of ``df`` with every row that ``fn`` yields for its ``arg``.

    Rows are passed on as they are yielded, so what one line gives need not fit in an array.
    """
    ship_package(df.sparkSession)
    return df.lateralJoin(line_function(fn, return_type)(F.col(arg).outer()))
