"""Total orders over range partitions, and digests of rows in such an order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import kept
from keyflow.session import ship_package

#: Bits of ``at`` that count rows within a partition.
PARTITION_BITS = 33
#: Neighbouring rows that are handled as one: 2 ** PIECE_BITS.
PIECE_BITS = 13

def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows in range partitions sorted by ``keys``, written once, with ``at`` rising along the whole order.

    Rows with equal keys stay in the order in which they are read and may lie in several partitions,
    so no group of copies has to fit in one.
    """
    numbered = rows.withColumn("at", F.monotonically_increasing_id())
    ordered = numbered.repartitionByRange(*keys, "at").sortWithinPartitions(*keys, "at")
    return kept(ordered.withColumn("at", F.monotonically_increasing_id()))


def piece(at: str = "at") -> Column:
    """The number of the stretch of neighbouring rows that a row lies in."""
    return F.shiftright(F.col(at), PIECE_BITS)


def ordered_digests(rows: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """The SHA-256 of each key's texts joined in order: ``key`` and ``sha256``, in lowercase hex.

    ``rows`` have the ``piece`` that they lie in, and may say with ``alone`` that their key lies in no other. The texts of a
    piece are joined side by side. Only those of a key with several pieces are moved again, and pass one after another
    through its digest, so they are never held together.
    """
    ship_package(rows.sparkSession)
    alone = F.col("alone") if "alone" in rows.columns else F.lit(False)
    lines = F.array_sort(F.collect_list(F.struct(*order, F.col(text).alias("_text"))))
    joined = rows.groupBy(key, "piece").agg(F.array_join(F.transform(lines, lambda x: x["_text"]), separator).alias("text"), F.first(alone).alias("alone"))
    joined = (joined.select(F.col(key).alias("key"), "piece", "alone", F.when(F.col("alone"), F.sha2("text", 256)).otherwise(F.col("text")).alias("text"))
              .repartition("key").sortWithinPartitions("key", "piece"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, found = [], []
            for value, alone, part in zip(batch.column(0), batch.column(1), batch.column(2)):
                if digest is not None and value == current:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = value, hashlib.sha256()
                if alone.as_py():
                    keys.append(value)
                    found.append(part.as_py())
                    digest = None
                else:
                    digest.update(part.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[0]), pa.array(found, pa.string())], names=["key", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["key", "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    return joined.select("key", "alone", "text").mapInArrow(digests, f"key {kind}, sha256 string").withColumnRenamed("key", key)
