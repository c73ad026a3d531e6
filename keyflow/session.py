"""Session settings and the shared scratch folder used by stateful jobs."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC record times, adaptive execution (runtime
# broadcast of small sides, partition coalescing and skew-join splitting) and
# Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed key even where the next step then has to shuffle again.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "keyflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with keyflow's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints, state and materialized tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session names none (a local run) is a fresh folder made and
    registered as the checkpoint directory. On a cluster a local folder would be
    lost with its machine, so a session without a shared one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    root = scratch_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def computed_once(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, for plans that read them more than once."""
    scratch_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the keyflow package importable on executors (once per application).

    Jobs that run Python on executors (pandas state functions, user mappers)
    need the package there; this zips it and adds it with ``addPyFile``, as
    ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="keyflow-pkg-")
    archive = shutil.make_archive(os.path.join(out, "keyflow"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="keyflow")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
