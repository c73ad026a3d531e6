"""Reading corpus tables and cutting lineage in storage that every executor shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyflow.session import run_dir, scratch_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in here remove their shuffle files when they end.

    Otherwise these stay until the driver happens to collect its garbage, so that the files of all steps add up.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def kept(df: DataFrame) -> DataFrame:
    """The rows computed once and written to the shared checkpoint folder.

    Later reads survive the loss of executors; Spark's cleaner removes the files once the
    DataFrame is out of use (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    scratch_dir(df.sparkSession)
    with _shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


class Interim:
    """Tables that one computation writes compressed to the shared folder and removes again once it is done with them."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.tables = spark, run_dir(spark, name), 0

    def written(self, df: DataFrame) -> DataFrame:
        """The rows, written once."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        with _shuffles_freed(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Remove the tables; nothing that still reads them may be run afterwards."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
