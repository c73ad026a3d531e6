"""Document quality by a vote of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.shingles import chunks, mix, word_hashes
from keyflow.session import ship_package

#: Labelled documents that the classifier learns from; more are sampled down to this many.
LABELLED_ROWS = 8192
#: Hashed terms and latent dimensions.
TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
#: Documents whose products with the labelled vectors are formed together.
BLOCK_DOCS = 256
#: Words among which repeated ones are counted.
STRETCH_WORDS = 1000
ACCEPTED = 0.3

_SPECIAL = 8


def term_counts(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Rows of term weights for successive blocks of whole texts.

    Terms are hashed byte trigrams, which see case, punctuation and word forms in any language, and a few
    terms for how often words repeat. Weights are 1 + log of the count; a text without bytes has none.
    """
    buckets = TERMS - _SPECIAL
    for first in range(0, len(texts), BLOCK_DOCS):
        block = texts[first:first + BLOCK_DOCS]
        counts = np.zeros((len(block), TERMS), dtype=np.float32)
        for start, run in chunks(block):
            data = np.frombuffer(b"".join(b" " + t + b" " for t in run), dtype=np.uint8).astype(np.uint32)
            owner = np.repeat(np.arange(len(run)), [len(t) + 2 for t in run])
            grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            slots = (grams * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(buckets)
            same = owner[:-2] == owner[2:]
            found = np.bincount(owner[:-2][same] * buckets + slots[same], minlength=len(run) * buckets)
            part = counts[start:start + len(run)]
            part[:, :buckets] = found.reshape(len(run), buckets)
            part[[not t for t in run]] = 0
            hashes, words = word_hashes(run)
            ends = np.cumsum(words)
            for i, (end, n) in enumerate(zip(ends.tolist(), words.tolist(), strict=True)):
                if n > 1:
                    own = hashes[end - n:end]
                    # Words repeat the more the longer a text is, so each counts among its own stretch only.
                    stretch = np.arange(n, dtype=np.uint64) // np.uint64(STRETCH_WORDS)
                    repeated = 1 - len(np.unique(own ^ mix(stretch))) / n
                    follows = np.count_nonzero(own[1:] == own[:-1]) / n
                    part[i, buckets + int(repeated * 3.99)] = n
                    part[i, buckets + 4 + int(follows * 3.99)] = n
        yield np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0).astype(np.float32)


@dataclass
class Neighbours:
    """Term weights, the projection and the labelled vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        x = (counts * self.weights) @ self.projection
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def votes(self, vectors: np.ndarray) -> np.ndarray:
        """The share of label 1 among each vector's nearest labelled vectors, weighted by cosine."""
        cosines = vectors @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(float) ** 4
        return (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """The latent space of labelled documents' term weights: their leading singular directions.

    Rows are taken in blocks, so that little more than ``counts`` itself is held at a time.
    """
    blocks = [slice(i, i + BLOCK_DOCS) for i in range(0, len(counts), BLOCK_DOCS)]
    weights = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1).astype(np.float32)
    products = np.zeros((TERMS, TERMS), dtype=np.float32)
    for block in blocks:
        rows = counts[block].astype(np.float32) * weights
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        products += rows.T @ rows
    _, directions = np.linalg.eigh(products)
    model = Neighbours(weights, directions[:, -DIMENSIONS:].copy(), np.zeros((0, DIMENSIONS)), labels)
    model.vectors = np.concatenate([model.project(counts[block].astype(np.float32)) for block in blocks])
    return model


def _learned(docs: DataFrame, labels: DataFrame) -> Neighbours | None:
    """The classifier learned from the labelled documents (``id``, ``label``), at most LABELLED_ROWS of them; None without any.

    One task fits it, as its sample is bounded. Only the fitted vectors, about 2 MB, reach the driver.
    """

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for block in term_counts(batch.column(1).to_pylist()) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "terms"])

    def fitted(table: pa.Table) -> pa.Table:
        # The order of the rows decides how sums are rounded.
        order = np.argsort(table["at"].to_numpy())
        counts = np.zeros((len(table), TERMS), dtype=np.float16)
        for row, at in enumerate(order):
            counts[row] = np.frombuffer(table["terms"][int(at)].as_buffer(), dtype=np.float16)
        return pa.table({"model": pa.array([pickle.dumps(fit_neighbours(counts, table["label"].to_numpy()[order]))], pa.binary())})

    chosen = labels.orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED_ROWS)
    rows = docs.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(weighted, "label double, terms binary")
    model = rows.withColumn("at", F.monotonically_increasing_id()).groupBy().applyInArrow(fitted, "model binary").first()
    return pickle.loads(model["model"]) if model else None


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Each document's ``score``, the likelihood of label 1 from 0 to 1, and ``predicted`` (1 from a score of 0.3).

    ``labels`` holds the rows to learn from (``id_col`` and ``label_col``, 0 or 1); rows with a null in either are
    passed over. Only texts enter a score. All columns of ``docs`` are kept, one row per input row; columns
    named ``score`` or ``predicted`` are replaced. Null and empty texts score 0. Without any labelled
    document every other text scores 0.5. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    model = spark.sparkContext.broadcast(_learned(texts, known))

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros(0)]
            for block in term_counts(batch.to_pylist()):
                votes = model.value.votes(model.value.project(block)) if model.value else np.full(len(block), 0.5)
                found.append(np.where(block.any(axis=1), votes, 0.0))
            yield pa.array(np.concatenate(found))

    # Only the texts go to Python, and only the scores come back.
    score = F.arrow_udf(scored, "double")(F.col(text_col))
    return docs.drop("score", "predicted").withColumn("score", score).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
