"""List files: one row per text line, exactly as read.

Lists are plain text even when a file is named ``.csv``: there is no header
and no comma handling, and nothing is trimmed or case folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file (or a folder of them) as a ``line string`` table.

    ``spark.read.text`` splits the input into byte ranges, so a list file of
    any size is read by many tasks in parallel.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_list_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a list that was already loaded into a table with a ``line`` column."""
    return spark.read.parquet(path).select("line")
