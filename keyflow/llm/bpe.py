"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import ship_package

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded piece by piece.
PIECE_CHARS = 1 << 16
#: Bytes of text or tokens that a task returns at a time.
CHUNK_BYTES = 8 << 20
_BREAK = re.compile(r"\S(?=\s)")
_ENCODINGS: dict[int, tiktoken.Encoding] = {}


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    key = hash(ranks)
    if key not in _ENCODINGS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[key] = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _ENCODINGS[key]


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """The text cut where white space follows another character.

    No match of the split pattern reaches across such a place or looks past it from before, so the
    pieces' tokens are the whole text's tokens. Without such a place the text stays whole.
    """
    start = 0
    while len(text) - start > limit:
        cut = _BREAK.search(text, start + limit - 1)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The token ids of a whole text; none for a null."""
    parts = [np.asarray(encoding.encode_ordinary(p), dtype="<u4") for p in pieces(text or "")]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _mapped(batches: Iterator[pa.RecordBatch], convert, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The batches with their last column converted to binary value by value, returned in bounded parts."""
    for batch in batches:
        first, out, size = 0, [], 0
        values = batch.column(batch.num_columns - 1)
        for at, value in enumerate(values, 1):
            out.append(convert(value))
            size += len(out[-1])
            if size > CHUNK_BYTES or at == len(values):
                kept = [c.slice(first, len(out)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(out, pa.binary())], names=names)
                first, out, size = at, [], 0


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``id_col``, ``n_tokens`` and ``token_ids``, little-endian unsigned 32-bit integers.

    Whole texts are encoded, without special tokens. Null and empty texts have no tokens. One row per
    input row, whatever its id; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        return _mapped(batches, lambda text: encode_text(encoding, text.as_py()).tobytes(), ["id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(rows, f"id {kind}, token_ids binary")
    return encoded.select(F.col("id").alias(id_col), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def decode_documents(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_documents`` with ``decoded``, the raw bytes that their tokens stand for."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        twice = (pa.RecordBatch.from_arrays([*b.columns, b.column(2)], names=["id", "n_tokens", "token_ids", "decoded"]) for b in batches)
        return _mapped(twice, lambda ids: encoding.decode_bytes(np.frombuffer(ids.as_buffer(), "<u4").tolist()) if ids.is_valid else b"",
                       ["id", "n_tokens", "token_ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), "n_tokens", "token_ids")
            .mapInArrow(rows, f"id {kind}, n_tokens long, token_ids binary, decoded binary").withColumnRenamed("id", id_col))
