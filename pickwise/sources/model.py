"""The matrix-factorisation model that the scoring jobs load.

A saved model is a folder with three parts:

* ``metadata/`` -- one JSON line with ``class``, ``version`` and ``rank``
* ``data/user/`` -- Parquet, ``id, features`` per user
* ``data/product/`` -- Parquet, ``id, features`` per item

This is the layout MLlib's ``MatrixFactorizationModel.save`` writes, so
models trained elsewhere in Spark can be scored without conversion.  The same
three parts can also come from ordinary tables (``model_metadata``,
``user_factors``, ``item_factors``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_CLASS = "org.apache.spark.mllib.recommendation.MatrixFactorizationModel"
MODEL_VERSION = "1.0"


@dataclass(frozen=True)
class FactorModel:
    """Factor tables of a model plus the vector length every vector should have."""

    rank: int
    users: DataFrame
    items: DataFrame


def _factors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("features").cast("array<double>").alias("features"),
    )


def model_rank(metadata: DataFrame) -> int:
    """Read and check the model header.

    The header must hold exactly one row whose ``rank`` is positive; anything
    else means the model cannot be trusted and the job stops.  At most two
    rows are fetched, whatever the table's size.
    """
    rows = metadata.select(F.col("rank").cast("bigint").alias("rank")).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model metadata must hold exactly one row, found {len(rows)}")
    rank = rows[0]["rank"]
    if rank is None or rank <= 0:
        raise ValueError(f"model rank must be a positive integer, found {rank!r}")
    return int(rank)


def model_from_tables(
    metadata: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> FactorModel:
    """Build a model from already loaded header and factor tables."""
    return FactorModel(model_rank(metadata), _factors(user_factors), _factors(item_factors))


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model saved in the layout described in this module."""
    metadata = spark.read.json(os.path.join(path, "metadata"))
    users = spark.read.parquet(os.path.join(path, "data", "user"))
    items = spark.read.parquet(os.path.join(path, "data", "product"))
    return model_from_tables(metadata, users, items)


def save_factor_model(
    spark: SparkSession,
    path: str,
    rank: int,
    user_factors: DataFrame,
    item_factors: DataFrame,
    mode: str = "errorifexists",
) -> None:
    """Write a model in the saved layout: a header line and two factor tables."""
    header = spark.createDataFrame(
        [(MODEL_CLASS, MODEL_VERSION, int(rank))], "class string, version string, rank int"
    )
    header.coalesce(1).write.mode(mode).json(os.path.join(path, "metadata"))
    _factors(user_factors).write.mode(mode).parquet(os.path.join(path, "data", "user"))
    _factors(item_factors).write.mode(mode).parquet(os.path.join(path, "data", "product"))
