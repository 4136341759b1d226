"""Operators on rating events: counts, scoring, evaluation and training.

Ratings are the largest input and are skewed: one popular item can hold a
tenth of all rows.  Every operator here either aggregates with map-side
combining before the shuffle or joins the ratings to factor tables, which
are bounded by the number of users and items; AQE broadcasts the factor
side when it is small and otherwise splits the partitions of hot items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.vectors import dot
from pickwise.operators.basics import override_defaults
from pickwise.operators.sizing import broadcast_if_small
from pickwise.operators.topk import block_candidates, keep_top_k

MIN_RATING = 0.5
MAX_RATING = 5.0
RATINGS_PER_BLOCK = 2_000_000


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a non-null value inside the rating scale (0.5 to 5.0)."""
    r = F.col("rating")
    return ratings.where(r.isNotNull() & (r >= MIN_RATING) & (r <= MAX_RATING))


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings set aside before training: null or outside the rating scale."""
    r = F.col("rating")
    return ratings.where(r.isNull() | (r < MIN_RATING) | (r > MAX_RATING))


def item_rating_counts(item_factors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every model item with its number of rating rows, 0 when unrated.

    Every rating row counts (repeats, null ratings and late rows included);
    ratings of items outside the model are ignored.  Columns ``item_id,
    n_ratings``.
    """
    defaults = item_factors.select(F.col("id").alias("item_id"), F.lit(0).cast("bigint").alias("n_ratings"))
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return override_defaults(defaults, counts, "item_id", "n_ratings")


def _with_vectors(pairs: DataFrame, valid_users: DataFrame, valid_items: DataFrame) -> DataFrame:
    """Attach both factor vectors to (user, item) rows.

    Users come first, so the shuffle by user carries no item vectors.  The item
    side is broadcast when its measured size allows, so the rows of a very
    popular item never meet in one reducer; above the threshold the join is
    shuffled and AQE splits the hot item's partition.
    """
    u = valid_users.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    i = valid_items.select(F.col("id").alias("item_id"), F.col("features").alias("_i"))
    i = broadcast_if_small(i, F.size("_i") * F.lit(8) + F.lit(32))
    return pairs.join(u, on="user_id", how="inner").join(i, on="item_id", how="inner")


def score_rated_pairs(
    ratings: DataFrame, valid_users: DataFrame, valid_items: DataFrame, rank: int | None = None
) -> DataFrame:
    """Model score of every distinct rated (user, item) pair.

    Pairs whose user or item lacks a valid vector are left out.  The pairs
    are de-duplicated first, on both ids, so the shuffle spreads even the
    rows of the most rated item.  Columns ``user_id, item_id, score``.
    """
    pairs = ratings.select("user_id", "item_id").distinct()
    return _with_vectors(pairs, valid_users, valid_items).select(
        "user_id", "item_id", dot("_u", "_i", rank).alias("score")
    )


def evaluate_model(
    ratings: DataFrame, valid_users: DataFrame, valid_items: DataFrame, rank: int | None = None
) -> DataFrame:
    """How well the model reproduces recorded ratings.

    Over usable ratings whose user and item have valid vectors (repeated rows
    count each time): ``n``, ``rmse`` and ``mae`` of the dot-product
    prediction; both errors are null when ``n`` is 0.
    """
    scored = _with_vectors(
        usable_ratings(ratings).select("user_id", "item_id", "rating"), valid_users, valid_items
    ).select((dot("_u", "_i", rank) - F.col("rating")).alias("err"))
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg(F.abs("err")).alias("mae"),
    )


def compare_models(ratings: DataFrame, models: list[tuple[DataFrame, DataFrame]], rank: int) -> DataFrame:
    """The error of several models (user and item vectors) over the ratings that all of them can predict.

    One row: ``n`` and a column ``rmse_0, rmse_1, ...`` for each model; the errors are
    null when ``n`` is 0.
    """
    scored = ratings.select("user_id", "item_id", "rating")
    for k, (users, items) in enumerate(models):
        error = (dot("_u", "_i", rank) - F.col("rating")).alias(f"_{k}")
        scored = _with_vectors(scored, users, items).select(*scored.columns, error)
    errors = [F.sqrt(F.avg(F.col(f"_{k}") * F.col(f"_{k}"))).alias(f"rmse_{k}") for k in range(len(models))]
    return scored.agg(F.count(F.lit(1)).alias("n"), *errors)


def train_factors(
    ratings: DataFrame,
    rank: int,
    max_iter: int = 15,
    reg_param: float = 0.08,
    seed: int = 42,
    num_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit user and item factors to usable ratings with Spark's ALS.

    ALS partitions users and items into blocks and exchanges only the factor
    blocks each iteration.  By default there is a block for each
    ``RATINGS_PER_BLOCK`` ratings and at least one for each core, so training
    scales with the data and the cluster.  ALS checkpoints its lineage to the
    session's checkpoint folder every few iterations.
    Returns ``(user_factors, item_factors)`` as ``id bigint, features
    array<double>``.
    """
    from pyspark.ml.recommendation import ALS

    used = usable_ratings(ratings).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("float").alias("rating"),
    )
    als = ALS(
        rank=int(rank),
        maxIter=max_iter,
        regParam=reg_param,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        seed=seed,
        nonnegative=False,
        implicitPrefs=False,
        checkpointInterval=5,
    )
    if not num_blocks:
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(cores, -(-used.count() // RATINGS_PER_BLOCK))
    model = als.setNumBlocks(num_blocks).fit(used)

    def widen(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("id").cast("bigint").alias("id"),
            F.col("features").cast("array<double>").alias("features"),
        )

    return widen(model.userFactors), widen(model.itemFactors)


def factor_table(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Both factor tables as one ``side, id, features`` table."""
    return user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        item_factors.select(F.lit("item").alias("side"), "id", "features")
    )


def late_rating_share(ratings: DataFrame, window_start: Column) -> DataFrame:
    """Per item, how many of its ratings carry a time before ``window_start``.

    Every rating row counts; one without a time is not late.  Columns
    ``item_id, n_ratings, late_ratings, late_share``.
    """
    counts = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.col("rated_at") < window_start).alias("late_ratings")
    )
    return counts.withColumn("late_share", F.col("late_ratings") / F.col("n_ratings"))


def evaluate_top_k(
    ratings: DataFrame, valid_users: DataFrame, valid_items: DataFrame, rank: int, k: int, liked_from: float
) -> DataFrame:
    """How often top-``k`` lists hold items that their users like.

    A user likes an item with a usable rating of ``liked_from`` or more, and
    users who like something are evaluated.  Method ``model`` gives them their
    own lists, ``popular`` gives everyone the ``k`` items with the most such
    users.  Columns ``method, users, hits, hit_users, precision``.
    """
    likes = usable_ratings(ratings).where(F.col("rating") >= liked_from).select("user_id", "item_id").distinct()
    likes = likes.join(valid_users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    items = broadcast_if_small(valid_items.select(F.col("id").alias("item_id")), F.lit(16))
    likes = likes.join(items, "item_id", "left_semi")
    users = valid_users.join(likes.select(F.col("user_id").alias("id")), "id", "left_semi")
    picks = keep_top_k(block_candidates(users, valid_items, rank, k), k)
    fans = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("fans"))
    popular = fans.orderBy(F.col("fans").desc(), "item_id").limit(k).select("item_id")

    evaluated = likes.agg(F.countDistinct("user_id").alias("users"))
    shown = {
        "model": (picks.join(likes, ["user_id", "item_id"], "left_semi"), picks.agg(F.count(F.lit(1))).scalar()),
        "popular": (
            likes.join(F.broadcast(popular), "item_id", "left_semi"),
            popular.agg(F.count(F.lit(1))).scalar() * evaluated.scalar(),
        ),
    }
    rows = [
        hits.agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("user_id").alias("hit_users")).select(
            F.lit(method).alias("method"),
            evaluated.scalar().alias("users"),
            "hits",
            "hit_users",
            F.try_divide(F.col("hits").cast("double"), entries).alias("precision"),
        )
        for method, (hits, entries) in shown.items()
    ]
    return rows[0].unionByName(rows[1])
