"""Vectors for users whom the model doesn't know yet, from their own ratings.

With the items' vectors fixed, a user's best vector is the solution of a small
system of linear equations.  Its coefficients are sums over the user's ratings, which
Spark combines before the shuffle, so a user with very many ratings is no heavier than
others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.ratings import usable_ratings
from pickwise.operators.sizing import broadcast_if_small

# The solver runs in Python workers that needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _solve(rank: int, penalty: float):
    upper = np.triu_indices(rank)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            products, sums = (np.stack([batch.column(f"{x}{k}").to_numpy() for k in range(size)], axis=1)
                              for x, size in (("p", len(upper[0])), ("s", rank)))
            systems = np.zeros((len(n), rank, rank))
            systems[:, upper[0], upper[1]] = systems[:, upper[1], upper[0]] = products
            systems[:, range(rank), range(rank)] += penalty * n[:, None]
            found = np.linalg.solve(systems, sums[:, :, None])[:, :, 0]
            features = pa.ListArray.from_arrays(np.arange(0, found.size + 1, rank, dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), features], ["id", "features"])

    return solve


def fit_new_users(ratings: DataFrame, valid_users: DataFrame, valid_items: DataFrame, rank: int, penalty: float) -> DataFrame:
    """``id, features`` for users with usable ratings of valid items who aren't in ``valid_users``.

    A vector ``u`` minimises the sum of ``(rating - u.v)^2`` over the user's ``n``
    ratings, ``v`` being the item's vector, plus ``penalty * n * |u|^2``.  Repeated
    rows count each time.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0, as few ratings don't settle a vector")
    known = valid_users.select(F.col("id").alias("user_id"))
    rated = usable_ratings(ratings).select("user_id", "item_id", "rating").join(known, "user_id", "left_anti")
    items = valid_items.select(F.col("id").alias("item_id"), *(F.col("features")[k].alias(f"v{k}") for k in range(rank)))
    rated = rated.join(broadcast_if_small(items, F.lit(8 * rank + 24), bound=valid_items), "item_id")
    pairs = enumerate(combinations_with_replacement(range(rank), 2))
    sums = rated.groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.col(f"v{a}") * F.col(f"v{b}")).alias(f"p{k}") for k, (a, b) in pairs),
        *(F.sum(F.col("rating") * F.col(f"v{k}")).alias(f"s{k}") for k in range(rank)),
    )
    return sums.mapInArrow(_solve(rank, penalty), "id bigint, features array<double>")
