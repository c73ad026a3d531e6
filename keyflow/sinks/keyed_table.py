"""A named keyed table maintained from micro-batches of upserts and deletes.

Plain Parquet has no MERGE, so the table is a folder of batch folders
(``batch_id=N``).  Each batch folder holds, per key and source partition, the
batch's latest changes (a null value is a delete).  A batch is written to a
staging folder and renamed into place only when complete, so readers never
see half of one; writing batch N again replaces the same folder, so a
replayed batch leaves the table unchanged.  Every so many batches the latest changes
of all of them are written together.  A snapshot applies the latest-record rule to
that and the batches since, and drops deletes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.tables import latest_per_key, latest_per_partition

CHANGE_COLUMNS = ["key", "partition", "offset", "timestamp", "value"]
#: Batches after which a table's latest changes are written together again.
COMPACT_EVERY = 20
TOGETHER = "_together"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish_folder(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None,
                   file_format: str = "parquet") -> bool:
    """Write ``df`` as ``folder/batch_id=N`` atomically, once.

    The rows go to a staging folder and are renamed into place when complete.
    A batch already published is left as it is (a replayed micro-batch holds
    the same rows), so readers never see half of a batch or a batch twice.
    Returns whether this call published it.
    """
    spark = df.sparkSession
    fs, final, jvm = _fs(spark, f"{folder}/batch_id={batch_id}")
    if fs.exists(final):
        return False
    staging = f"{folder}/_staging/batch_id={batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").save(staging, file_format, partitionBy=partition_by)
    fs.mkdirs(final.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
        raise OSError(f"could not publish batch {batch_id} of {folder}")
    return True


def publish_batch(changes: DataFrame, table_dir: str, batch_id: int, one_per_key: bool = False) -> bool:
    """Publish one batch of changes (``key, partition, offset, timestamp, value``) of a keyed table.

    With ``one_per_key`` no key has several changes, so none has to be picked.
    """
    latest = changes.select(*CHANGE_COLUMNS)
    if not one_per_key:
        latest = latest_per_partition(latest, ["key"], ["value"])
    published = publish_folder(latest, table_dir, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        compact(changes.sparkSession, table_dir, batch_id)
    return published


def published_batches(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the batches that ``folder`` holds, ascending; none if it does not exist."""
    fs, root, _ = _fs(spark, folder)
    names = [entry.getPath().getName() for entry in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))


def publish_new(rows: DataFrame, folder: str, identity: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Publish the rows that ``folder`` does not hold yet as its next batch; return all it then holds.

    ``identity`` names the columns that tell rows apart, so running a job again adds nothing twice.
    Files of different values of ``partition_by`` lie in folders of their own.
    """
    spark, fresh = rows.sparkSession, rows
    done = published_batches(spark, folder)
    reader = spark.read.schema(rows.schema)
    if done:
        held = reader.parquet(folder).select(*(F.col(c).alias(f"_{c}") for c in identity))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity))
        fresh = rows.join(held, same, "left_anti")
    publish_folder(fresh, folder, max(done, default=-1) + 1, partition_by)
    return reader.parquet(folder).select(*rows.columns)


def publish_changed(rows: DataFrame, folder: str, identity: list[str]) -> DataFrame:
    """Publish the rows that are new or differ from the newest one of their ``identity``; return the newest of each.

    A later batch replaces what earlier ones say of the same identity, so followers of ``folder`` apply its batches in order.
    """
    spark, rest = rows.sparkSession, [c for c in rows.columns if c not in identity]

    def newest() -> DataFrame:
        held = spark.read.parquet(folder).groupBy(*identity).agg(F.max_by(F.struct(*rest), "batch_id").alias("r"))
        return held.select(*identity, "r.*").select(*rows.columns)

    done, fresh = published_batches(spark, folder), rows
    if done:
        held = newest().select(*(F.col(c).alias(f"_{c}") for c in rows.columns))
        fresh = rows.join(held, reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns)), "left_anti")
    publish_folder(fresh, folder, max(done, default=-1) + 1)
    return newest()


def as_changes(rows: DataFrame, batch_id: int, key: str = "key", value: str = "value") -> DataFrame:
    """Keyed values as table changes ordered by batch; a null value deletes its key."""
    return rows.select(F.col(key).alias("key"), F.lit(0).alias("partition"), F.lit(batch_id).cast("long").alias("offset"),
                       F.current_timestamp().alias("timestamp"), F.col(value).cast("long").alias("value"))


def refresh(rows: DataFrame, table_dir: str, key: str = "key", value: str = "value") -> DataFrame:
    """Bring a keyed table to a whole new result and return its snapshot.

    Only differences are published: new and changed keys, and a delete for each key that is gone.
    """
    spark = rows.sparkSession
    done = published_batches(spark, table_dir)
    changes = rows.select(F.col(key).alias("key"), F.col(value).alias("value"))
    if done:
        held = snapshot(spark, table_dir).select(F.col("key").alias("held_key"), F.col("value").alias("held"))
        changes = (changes.join(held, F.col("key") == F.col("held_key"), "full").where(~F.col("value").eqNullSafe(F.col("held")))
                   .select(F.coalesce("key", "held_key").alias("key"), "value"))
    batch_id = max(done, default=-1) + 1
    publish_batch(as_changes(changes, batch_id), table_dir, batch_id)
    return snapshot(spark, table_dir)


def read_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every published change row of the table, with its ``batch_id``."""
    return (spark.read.option("basePath", table_dir)
                 .parquet(f"{table_dir}/batch_id=*")
                 .select(*CHANGE_COLUMNS, "batch_id"))


def latest_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The changes that decide the current table: those last written together, and the batches since."""
    together = published_batches(spark, f"{table_dir}/{TOGETHER}")
    since = [n for n in published_batches(spark, table_dir) if not together or n > together[-1]]
    folders = [f"{table_dir}/{TOGETHER}/batch_id={n}" for n in together[-1:]] + [f"{table_dir}/batch_id={n}" for n in since]
    return reduce(DataFrame.unionByName, (spark.read.parquet(folder).select(*CHANGE_COLUMNS) for folder in folders))


def snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per key whose latest change is not a delete."""
    cur = latest_per_key(latest_changes(spark, table_dir), ["key"], ["value"])
    return cur.where(F.col("value").isNotNull()).select("key", "value")


def compact(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Write the latest changes of all batches up to ``batch_id`` together (deletes kept), so that readers need only those."""
    publish_folder(latest_per_partition(latest_changes(spark, table_dir), ["key"], ["value"]), f"{table_dir}/{TOGETHER}", batch_id)
