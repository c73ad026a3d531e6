"""User-supplied folds over each key's events in order."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyflow.session import ship_package

#: Result rows returned in one batch.
BATCH_ROWS = 10_000


def fold_events(events: DataFrame, key: str, order: list[str], step: Callable[[Any, Any], Any], output: str,
                initial: Callable[[], Any] = lambda: None, closes: Callable[[Any, Any], bool] | None = None,
                result: Callable[[Any], tuple] = lambda state: (state,)) -> DataFrame:
    """Fold each key's events into a state with the caller's function; one row per key and state that remains.

    ``step(state, event)`` returns the next state. The first state is ``initial()``; a step that returns None deletes the key's state, and the next
    event starts anew. ``event`` has the columns of ``events`` as attributes. Where ``closes(state, event)`` holds, the state so
    far is a result of its own and the event starts anew. ``result`` turns a state into the columns of ``output``
    (a schema such as ``"value bigint"``); the key comes first.

    Events pass through the function one by one, sorted by ``order``, so a key need not fit in memory. One task folds all
    events of a key, since nothing is known of the function; reduce them beforehand where a key has very many.
    """
    ship_package(events.sparkSession)
    schema = T.StructType([events.schema[key], *T._parse_datatype_string(output)])
    names = events.columns
    at, arrow = names.index(key), to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        event_type = namedtuple("Event", names, rename=True)
        done: list[tuple] = []
        current, state = None, None
        for batch in batches:
            for event in map(event_type._make, zip(*(column.to_pylist() for column in batch.columns))):
                if event[at] != current:
                    if state is not None:
                        done.append((current, *result(state)))
                    current, state = event[at], None
                elif state is not None and closes is not None and closes(state, event):
                    done.append((current, *result(state)))
                    state = None
                state = step(initial() if state is None else state, event)
            if len(done) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in done], arrow)
                done = []
        if state is not None:
            done.append((current, *result(state)))
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in done], arrow)

    ordered = events.where(events[key].isNotNull()).repartition(key).sortWithinPartitions(key, *order)
    return ordered.mapInArrow(fold, schema)
