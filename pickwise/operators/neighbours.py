"""Best matches by factor vectors other than the items of a user.

Both operators reuse the blocked top-k: it only sees two sets of vectors, so
the items of a campaign can look for users, and items for other items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.vectors import dot
from pickwise.operators.lists import key_lines
from pickwise.operators.topk import block_candidates, keep_top_k


def campaign_audience(
    campaign: DataFrame,
    item_lookup: DataFrame,
    user_lookup: DataFrame,
    valid_users: DataFrame,
    valid_items: DataFrame,
    rank: int,
    n: int,
) -> DataFrame:
    """The ``n`` known users with the highest score for each promoted item.

    An item promoted by several lines or keys counts once, and a user with
    several keys is listed once, under the smallest.  Ties go to the lower
    user id.  Columns ``item_id, rank, user_id, user_key, score``.
    """
    keys = key_lines(campaign).select("item_key").distinct()
    promoted = item_lookup.join(keys, "item_key", "left_semi").select(F.col("item_id").alias("id"))
    known = user_lookup.groupBy("user_id").agg(F.min("user_key").alias("user_key"))
    items = valid_items.join(promoted, "id", "left_semi")
    users = valid_users.join(known.select(F.col("user_id").alias("id")), "id", "left_semi")
    best = keep_top_k(block_candidates(items, users, rank, n), n)
    best = best.select(F.col("user_id").alias("item_id"), "rank", F.col("item_id").alias("user_id"), "score")
    return best.join(known, "user_id").select("item_id", "rank", "user_id", "user_key", "score")


def similar_items(valid_items: DataFrame, rank: int, k: int) -> DataFrame:
    """The ``k`` other items whose vectors have the highest cosine with each item's.

    Items whose vector is all zeros have no direction and take no part.  Equal
    vectors tie, and ties go to the lower item id.  Columns ``item_id, rank,
    similar_item_id, similarity``.
    """
    # dividing by the largest component first keeps the squares in range
    largest = F.array_max(F.transform("features", F.abs))
    scaled = valid_items.where(largest > 0).select("id", F.transform("features", lambda x: x / largest).alias("features"))
    length = F.sqrt(dot("features", "features", rank))
    units = scaled.select("id", F.transform("features", lambda x: x / length).alias("features"))
    # an item is usually on its own list, so one more is taken
    best = keep_top_k(block_candidates(units, units, rank, k + 1), k + 1).where("user_id != item_id")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("user_id").alias("item_id"),
        "rank",
        F.col("item_id").alias("similar_item_id"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"),
    )
