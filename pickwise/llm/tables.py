"""Work tables: results written once to shared storage and read back.

They cut long lineages, so a lost executor costs a reread and not a rerun.
They lie in the folder named by ``spark.checkpoint.dir``; call
``release_tables`` once the results built on them are written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pickwise.session import fresh_subdir

BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_made: list[str] = []


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused folder for a job's files, removed by ``release_tables``."""
    path = fresh_subdir(spark, label)
    _made.append(path)
    return path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet work table and read back.

    Meanwhile Python steps get ``BATCH_ROWS`` rows at a time, since texts are long.
    """
    path, conf = new_folder(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_tables(spark: SparkSession) -> None:
    """Delete the work tables that this process has made so far."""
    jvm = spark.sparkContext._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one NumPy array per row."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(x) for x in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, kind))
