"""Checks on the factor model before it is scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.vectors import is_valid_vector, vector_problem
from pickwise.operators.sizing import broadcast_if_small


def validate_factor_model(sides: dict[str, DataFrame], rank: int) -> DataFrame:
    """Every factor row that cannot be scored, with the reason.

    ``sides`` maps ``user``/``item`` to a factor table.  One row per invalid
    row: ``side, id, problem, length`` where ``problem`` is the first of
    ``null_vector``, ``wrong_length``, ``null_element``, ``not_finite`` that
    applies and ``length`` is the array length (null for a null vector).
    """
    out = None
    for side, factors in sides.items():
        bad = (
            factors.select(
                F.lit(side).alias("side"),
                F.col("id"),
                vector_problem("features", rank).alias("problem"),
                F.when(F.col("features").isNotNull(), F.size("features"))
                .cast("int")
                .alias("length"),
            )
        ).where(F.col("problem").isNotNull())
        out = bad if out is None else out.unionByName(bad)
    if out is None:
        raise ValueError("no factor tables given")
    return out


def tied_item_vectors(item_factors: DataFrame, rank: int) -> DataFrame:
    """Items whose valid vectors are identical, element by element.

    One row per item in a group of at least two: ``item_id, group_min_id,
    group_size``.  ``-0.0`` and ``0.0`` count as equal.  Groups are found by
    aggregating on the vector itself (a hash aggregate with map-side
    combining, so one very large group costs one row per map task), then
    joined back to name each member; no pairs of items are formed.
    """
    norm = item_factors.where(is_valid_vector("features", rank)).select(
        F.col("id"), F.transform("features", lambda x: x + F.lit(0.0)).alias("vec")
    )
    groups = (
        norm.groupBy("vec")
        .agg(F.min("id").alias("group_min_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    # at most one group per valid item, so the valid items bound its size
    groups = broadcast_if_small(groups, F.size("vec") * F.lit(8) + F.lit(48), bound=norm)
    return norm.join(groups, on="vec", how="inner").select(
        F.col("id").alias("item_id"), "group_min_id", "group_size"
    )
