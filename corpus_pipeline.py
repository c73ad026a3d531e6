"""The corpus pipeline: from raw documents to token ids, in five stages written one after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.boilerplate import drop_boilerplate
from keyflow.llm.bpe import encode_documents
from keyflow.llm.jaccard import jaccard_groups
from keyflow.llm.jobs import held_out, rank_file
from keyflow.llm.mixing import mix_sources
from keyflow.llm.quality import quality_scores
from keyflow.llm.storage import kept, read_table
from keyflow.session import run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return quality_scores(docs, labels).where("predicted = 1").select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of them; ``n_chars`` follows the text."""
    clean = drop_boilerplate(docs, F.col("source"))
    length = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _row_key() -> Column:
    """Tells rows apart by id and text, as ids may be null or repeated."""
    return F.xxhash64("doc_id", F.isnull("doc_id"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents without words are in no group and stay. A document without an id stays only if its group has no other.
    Rows that are equal in id and text are one document.
    """
    keys = docs.select(_row_key().alias("key"), "doc_id", "text")
    groups = kept(jaccard_groups(keys.select("key", "text"), "key").where("n_shingles > 0")
                  .groupBy("key").agg(F.first("component_id").alias("group"), F.count("*").alias("rows")))
    ids = keys.select("key", "doc_id").distinct().join(groups, "key")
    best = ids.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias("best"))
    gone = kept(ids.join(best, "group").where("key != best").select("key"))
    single = docs.join(gone, _row_key() == gone["key"], "left_anti")
    repeated = groups.where("rows > 1").select("key").join(gone, "key", "left_anti")
    once = single.join(repeated, _row_key() == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return single.join(repeated, _row_key() == repeated["key"], "left_anti").union(once)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it, to the nearest whole number."""
    rows = docs.select(_row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    taken = mix_sources(docs.select(_row_key().alias("key"), "text", "source"), "key").where("taken > 0")
    copies = taken.groupBy("key").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 0")
    return rows.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_site_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's rows are written as Parquet and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
