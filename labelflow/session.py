"""Session helpers: a local session for scripts and tests, and the shared work folder.

Jobs that write intermediate or final files put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name a shared file system
(HDFS, S3, ...); it is read from the session and never replaced. Only a local-mode
session with no setting gets a fresh temporary folder, so tests can run unconfigured.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "labelflow", shuffle_partitions: int | None = None) -> SparkSession:
    """A local-mode session with adaptive execution on, UI off and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set, a local-mode session gets a new temporary folder; any other master raises,
    because a machine-local folder is not visible to all executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="labelflow-")
    spark.sparkContext.setCheckpointDir(folder)  # Later calls find it there; the setting itself is fixed.
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(re.sub("^file:(//)?", "", path), exist_ok=True)
    return path


def remove_checkpoint(rdd: RDD) -> None:
    """Deletes the files that ``rdd.checkpoint()`` wrote in this run; ``rdd`` and what depends on it must be done with."""
    written = rdd.getCheckpointFile()
    if written:
        path = rdd.context._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(rdd.context._jsc.hadoopConfiguration()).delete(path, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df):
    """Round-robin ``df`` over the default parallelism when it has fewer partitions.

    A small table stored as one file scans as one or two partitions, which leaves CPU-heavy
    row work (regular expressions, tokenizing) on one core. Large inputs already span many
    partitions and are returned unchanged, with no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
