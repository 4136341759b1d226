"""Reading named Parquet tables from an input folder.

The job's input tables have fixed schemas.  Declaring them spares Spark a
schema-inference job per table and makes a table with unexpected columns
fail at read time instead of somewhere in the middle of a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_CELLS = "row_key string, family string, qualifier string, value string, ts timestamp"
_FACTORS = "id bigint, features array<double>"
_LINES = "line string"

TABLE_SCHEMAS = {
    "model_metadata": "class string, version string, rank int",
    "item_factors": _FACTORS,
    "user_factors": _FACTORS,
    "item_lookup_cells": _CELLS,
    "user_lookup_cells": _CELLS,
    "rec_store_cells": _CELLS,
    "allow_list": _LINES,
    "deny_list": _LINES,
    "campaign_list": _LINES,
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder of part files."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema, if any.

    Parquet keeps the reads cheap: Catalyst pushes filters and the column
    selection of every later step down into the scan.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
