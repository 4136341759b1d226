"""Lists for users without recommendations: what their segment likes best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.ratings import MAX_RATING


def with_segments(user_lookup: DataFrame, segments: DataFrame) -> DataFrame:
    """``user_lookup`` with each key's ``segment``; keys without one share the empty segment.

    ``segments`` has ``row_key, value`` of the current segment cells.
    """
    named = segments.select(F.col("row_key").alias("user_key"), F.col("value").alias("segment"))
    return user_lookup.join(named, "user_key", "left").withColumn("segment", F.coalesce("segment", F.lit("")))


def best_liked(ratings: DataFrame, members: DataFrame, item_keys: DataFrame, k: int, liked_from: float) -> DataFrame:
    """``segment, items``: the ``k`` eligible items that most users of a segment like, best first.

    A user likes an item rated ``liked_from`` or more at least once.
    ``members`` has ``user_id, segment``, ``item_keys`` has ``item_id,
    item_key``.  Each element of ``items`` is ``rank, item_id, item_key,
    likes``; equal numbers of likes go to the lower id.
    """
    items = item_keys.groupBy("item_id").agg(F.min("item_key").alias("item_key"))
    liked = ratings.where(F.col("rating").between(liked_from, MAX_RATING)).select("user_id", "item_id").distinct()
    members = members.select("user_id", "segment").distinct()
    likes = liked.join(members, "user_id").groupBy("segment", "item_id").agg(F.count(F.lit(1)).alias("likes"))
    order = Window.partitionBy("segment").orderBy(F.col("likes").desc(), "item_id")
    best = likes.join(items, "item_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.groupBy("segment").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", "item_key", "likes"))).alias("items")
    )


def lists_for(users: DataFrame, best: DataFrame) -> DataFrame:
    """Each user's list from ``best_liked``: ``user_id, user_key, rank, item_id, item_key, likes``.

    ``users`` has ``user_id, user_key, segment``.
    """
    return users.join(best, "segment").select("user_id", "user_key", F.inline("items"))
