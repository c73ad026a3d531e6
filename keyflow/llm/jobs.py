"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.boilerplate import drop_boilerplate
from keyflow.llm.bpe import decode_documents, encode_documents
from keyflow.llm.curves import nearest_by_inner_product
from keyflow.llm.extraction import extract_main_text
from keyflow.llm.jaccard import jaccard_groups
from keyflow.llm.mixing import mix_sources
from keyflow.llm.pii import find_personal_data
from keyflow.llm.quality import quality_scores
from keyflow.llm.secrets import find_secrets
from keyflow.llm.sharding import shard_documents
from keyflow.llm.simhash import fingerprint_documents
from keyflow.llm.storage import read_table


def rank_file() -> str:
    """The rank file in the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 24 shards, and where they would be with one more."""
    return shard_documents(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents")
    return decode_documents(encode_documents(docs, rank_file()), rank_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"))


def held_out(id_col: str = "doc_id"):
    """Whether a labelled row is kept from learning: one in five, chosen by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled rows that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_scores(docs, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return drop_boilerplate(read_table(spark, folder, "documents"), F.col("source"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
