"""Session settings and the shared work folder.

The job is tuned through standard Spark settings only:

* adaptive query execution re-plans joins at run time (broadcast when the
  measured side is small, sort-merge otherwise), coalesces small shuffle
  partitions and splits skewed join partitions;
* Arrow carries the batches of the few Python steps (block scoring).

Intermediate tables that cut long lineages, the result store of the
registered queries and streaming checkpoints live under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    _BATCH_SETTING: str(BATCH_BYTES),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "pickwise", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with the job's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_made = threading.local()  # streams of one process work in threads of their own


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a fresh
    temporary folder is made and registered as the checkpoint folder; on a
    cluster an unset folder is an error, since a machine-local path would not
    be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)"
        )
    folder = tempfile.mkdtemp(prefix="pickwise-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Python steps get ``BATCH_BYTES`` of rows at a time.

    A Python worker holds two batches, so with Spark's own limit its memory goes on
    growing with the tables up to well over a hundred megabytes.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def work_table(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once to the work folder and read back, in a folder for each value of ``partition_by``."""
    path = fresh_subdir(df.sparkSession, label)
    _made.paths = [*getattr(_made, "paths", []), path]
    with small_batches(df.sparkSession):
        df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_work_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the work tables that this thread makes inside the block when it ends.

    Results that read them must be written by then.
    """
    before, _made.paths = getattr(_made, "paths", []), []
    try:
        yield
    finally:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name in _made.paths:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
        _made.paths = before
