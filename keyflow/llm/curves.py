"""Nearest neighbours by inner product through shifted space-filling curves.

Vectors are projected onto a few directions and placed on several Hilbert curves, each with its own
directions and shift. Along every curve the rows are range-partitioned and sorted, and each query scores
the rows in the key windows around it; the windows of all curves merge into a first ranking. Its last score
is a lower bound on what a better neighbour must reach, so the query then visits exactly those cells of the
first curve whose bound lies above it. The answer is therefore exact. On vectors that form groups few cells
remain; on vectors without structure, where no index can tell near from far, every cell is visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import kept
from keyflow.session import ship_package

CURVES = 4
AXES = 6
BITS = 10
#: Rows on either side of a query that one window holds.
REACH = 256
#: Vectors used to choose the projections and the cells.
SAMPLE_ROWS = 10_000
#: Cells along the first curve, whose centres are broadcast.
CELLS = 256
#: Rows and queries that meet in one task at a time.
BLOCK_ROWS = 8192


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """The position of each grid point (one row each, ``bits`` bits an axis) along the Hilbert curve."""
    axes = [grid[:, i].astype(np.int64) for i in range(grid.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i, axis in enumerate(axes):
            inverted = (axis & level) != 0
            swap = np.where(inverted, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inverted, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn, level = np.zeros(len(grid), np.int64), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(axes[-1] & level, level - 1, 0)
        level >>= 1
    keys = np.zeros(len(grid), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit & 1)
    return keys


class Curves:
    """Projections, shifts and first-curve cells, fitted on a bounded sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centre = sample.mean(axis=0)
        _, _, directions = np.linalg.svd(sample - self.centre, full_matrices=False)
        directions = directions[:CURVES * AXES]
        axes = min(AXES, len(directions))
        self.frames, self.edges = [], []
        for curve in range(CURVES):
            rotation = np.linalg.qr(rng.normal(size=(len(directions), len(directions))))[0] if curve else np.eye(len(directions))
            frame = (rotation @ directions)[:axes]
            spread = (sample - self.centre) @ frame.T
            low, high = spread.min(axis=0), spread.max(axis=0)
            width = np.maximum(high - low, 1e-12) * 1.5
            self.frames.append(frame)
            self.edges.append((low - width / 3 * rng.random(axes), width))
        keys = np.sort(self.keys(sample, 0))
        self.cuts = np.unique(keys[np.linspace(0, len(keys) - 1, CELLS + 1).astype(int)[1:-1]])

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        low, width = self.edges[curve]
        at = ((vectors - self.centre) @ self.frames[curve].T - low) / width
        return hilbert_keys(np.clip(at * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, self.keys(vectors, 0), side="right")


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal rows score the same wherever they lie in a block."""
    return np.einsum("qd,rd->qr", queries, rows, optimize=False)


def _best(query_ids, ids, scores, k: int) -> pa.Table:
    """Each query's k best rows other than itself, ties to smaller ids."""
    scores = np.where(query_ids[:, None] == ids[None, :], -np.inf, scores)
    if len(ids) > k:
        last = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        q, r = np.nonzero((scores >= last) & (scores > -np.inf))
    else:
        q, r = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[r], -scores[q, r], q))
    q, r = q[order], r[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    q, r = q[rank < k], r[rank < k]
    return pa.table({"query_id": query_ids[q], "vec_id": ids[r], "score": scores[q, r]})


def _windows(k: int):
    """Along sorted curve rows, each query's best rows within REACH places; one batch is held at a time."""

    def near(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        asks = np.flatnonzero(table["is_query"].to_numpy(zero_copy_only=False))
        for first in range(0, len(ids), REACH):
            here = asks[(asks >= first) & (asks < first + REACH)]
            if len(here):
                part = slice(max(0, first - REACH), first + 2 * REACH)
                yield from _best(ids[here], ids[part], _scores(vectors[here], vectors[part]), k).to_batches()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([tail, table]) if tail is not None else table
            yield from near(table)
            tail = table.slice(max(0, len(table) - REACH))

    return rows


def nearest_by_inner_product(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                             vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` (a column) selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller id, and a query is never its own neighbour. Fewer rows than ``k`` are all returned.

    Vectors that are null, all zero or hold a null or non-finite component take no part, nor do rows with a
    null id or with another length than most. Rows that repeat an id count once, with the smallest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usable = (F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = kept(rows.where(usable).groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    size = (rows.groupBy(F.size("vector").alias("size"))
            .agg(F.count("*").alias("count"), F.count_if("is_query").alias("queries")).orderBy(F.desc("count"), "size").first())
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.where(F.size("vector") == size["size"]), size["count"]
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    curves = Curves(_matrix(sample["vector"].combine_chunks()))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1))
            keys = np.stack([curves.keys(values, c) for c in range(CURVES)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64())), pa.array(curves.cells(values))],
                                             names=["id", "vector", "is_query", "keys", "cell"])

    rows = kept(rows.mapInArrow(placed, "id long, vector array<double>, is_query boolean, keys array<long>, cell long"))
    found_schema = "query_id long, vec_id long, score double"
    ordered = (rows.select("id", "vector", "is_query", F.posexplode("keys").alias("curve", "key"))
               .repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "id"))
    first = ordered.select("id", "vector", "is_query").mapInArrow(_windows(k), found_schema).distinct()
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floor = (first.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") == k)
             .select(F.col("query_id").alias("id"), F.col("score").alias("floor")))

    # A cell's rows lie within a radius of its centre, which bounds their inner product with any query.
    centres = spark.sparkContext.broadcast(_centres(rows, curves))
    asks = rows.where("is_query").select("id", "vector").join(floor, "id", "left")
    slices = max(1, -(-total // (len(centres.value[0]) * BLOCK_ROWS)))
    parts = max(1, -(-size["queries"] // BLOCK_ROWS))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, points, radii = centres.value
        for batch in batches:
            queries = _matrix(batch.column(1))
            least = np.nan_to_num(batch.column(2).to_numpy(zero_copy_only=False).astype(float), nan=-np.inf)
            bound = queries @ points.T + np.linalg.norm(queries, axis=1)[:, None] * radii[None, :]
            visits = [cells[b] for b in bound * (1 + 1e-9) + 1e-9 >= least[:, None]]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(visits, pa.list_(pa.int64()))], names=["id", "vector", "cells"])

    def dealt(blocks: int):
        return F.pmod(F.hash("id"), F.lit(blocks))

    def each(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # Rows of a cell and the queries that visit it meet in blocks of bounded size.
    asking = (asks.mapInArrow(routed, "id long, vector array<double>, cells array<long>")
              .select("id", "vector", dealt(parts).alias("part"), F.explode("cells").alias("cell"))
              .withColumn("slice", each(slices)))
    asked = rows.select("id", "vector", "cell", dealt(slices).alias("slice")).withColumn("part", each(parts))

    def met(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not len(queries) or not len(others):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, values = others["id"].to_numpy(), _matrix(others["vector"].combine_chunks())
        asked_ids, asked_values = queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
        return pa.concat_tables(_best(asked_ids[i:i + 512], ids, _scores(asked_values[i:i + 512], values), k)
                                for i in range(0, len(asked_ids), 512))

    keys = ["cell", "slice", "part"]
    found = asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(met, found_schema)
    return (found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _centres(rows: DataFrame, curves: Curves) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The occupied cells with their mean vectors and radii; at most CELLS of them."""
    sums = (rows.select("cell", F.posexplode("vector").alias("at", "x")).groupBy("cell", "at").agg(F.avg("x").alias("x"))
            .groupBy("cell").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda s: s["x"]).alias("centre")))
    away = F.sqrt(F.aggregate(F.zip_with("vector", "centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b))
    table = (rows.join(F.broadcast(sums), "cell").groupBy("cell").agg(F.first("centre").alias("centre"), F.max(away).alias("radius"))
             .orderBy("cell").toArrow())
    return table["cell"].to_numpy(), _matrix(table["centre"].combine_chunks()), table["radius"].to_numpy()
