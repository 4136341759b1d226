"""Approximate top-k for very large catalogues.

Exact top-k scores every user against every item.  Here the items are
clustered, and a task skips the clusters that are unlikely to improve a
user's list:

1. Spark ML's k-means puts the items into about as many clusters as the square
   root of their number.  Items are laid out by cluster and packed into blocks
   that tell where each cluster starts.
2. User vectors stay in their blocks, and the item blocks pass by them.  From
   the mean ``m`` and the variances ``v`` of a cluster's vectors, the scores
   that user ``u`` gives its items have a mean of ``u.m`` and a deviation of
   about ``sqrt(u^2.v)``.  A cluster is scored only for the users whose k-th
   best score so far is below the mean plus ``spread`` deviations.
3. The window of the exact operator merges the lists of tasks that saw
   different items.

Scores are exact dot products of the returned items; only the choice of items
is approximate.  A larger ``spread`` finds more of the true top-k and skips
less.  The more clustered the catalogue is, the more is skipped.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.topk import (
    CANDIDATE_SCHEMA,
    SCORE_CHUNK,
    keep_top_k,
    place_blocks,
    select_top,
    user_blocks,
    valid_factors,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTERED_BLOCK_SCHEMA = "ids array<bigint>, starts array<bigint>, vecs binary"


def _clustered_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each batch of ``cluster, id, features`` rows sorted by cluster."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        clusters = batch.column(0).to_numpy(zero_copy_only=False)
        vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        starts = np.flatnonzero(np.diff(clusters, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch.column(1).to_numpy(zero_copy_only=False)], pa.list_(pa.int64())),
                pa.array([starts], pa.list_(pa.int64())),
                pa.array([vectors.tobytes()], pa.binary()),
            ],
            names=["ids", "starts", "vecs"],
        )


class BestItems:
    """The best ``k`` items so far of each user of a block."""

    def __init__(self, user_ids: np.ndarray, users: np.ndarray, k: int, spread: float):
        self.user_ids, self.users, self.k, self.spread = user_ids, users, k, spread
        self.items = np.zeros((len(users), k), np.int64)
        self.scores = np.full((len(users), k), -np.inf)
        self.scored_pairs = 0

    def offer(self, ids: np.ndarray, items: np.ndarray, starts: np.ndarray) -> None:
        """Take in the items of a block, each user's most promising cluster first."""
        ends = np.append(starts[1:], len(ids))
        sizes = (ends - starts)[:, None]
        means = np.add.reduceat(items, starts) / sizes
        variances = np.maximum(np.add.reduceat(items * items, starts) / sizes - means * means, 0)
        hopes = self.users @ means.T + self.spread * np.sqrt((self.users * self.users) @ variances.T)
        nearest = hopes.argmax(axis=1)
        for first in (True, False):
            for cluster in np.argsort(-hopes.max(axis=0)):
                useful = ~(hopes[:, cluster] <= self.scores[:, -1]) & ((nearest == cluster) == first)
                own = slice(starts[cluster], ends[cluster])
                rows = np.flatnonzero(useful)
                for at in range(0, len(rows), SCORE_CHUNK):
                    self._score(rows[at : at + SCORE_CHUNK], ids[own], items[own])

    def _score(self, rows: np.ndarray, ids: np.ndarray, items: np.ndarray) -> None:
        _, columns, scores = select_top(self.users[rows], items, self.k)
        self.scored_pairs += len(rows) * len(items)
        scores = np.hstack([self.scores[rows], scores.reshape(len(rows), -1)])
        found = np.hstack([self.items[rows], ids[columns].reshape(len(rows), -1)])
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.items[rows] = np.take_along_axis(found, order, axis=1)

    def candidates(self) -> pa.RecordBatch:
        row, column = np.nonzero(self.scores > -np.inf)
        columns = [self.user_ids[row], self.items[row, column], self.scores[row, column]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["user_id", "item_id", "score"])


def _score_clusters(rank: int, k: int, spread: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for u_ids, u_vecs, i_ids, starts, i_vecs in zip(*batch.columns):
                user_ids = u_ids.values.to_numpy(zero_copy_only=False)
                # the item blocks for one user block usually come in a row
                if best is None or not np.array_equal(best.user_ids, user_ids):
                    if best is not None:
                        yield best.candidates()
                    users = np.frombuffer(u_vecs.as_buffer(), np.float64).reshape(-1, rank)
                    best = BestItems(user_ids.copy(), users.copy(), k, spread)
                items = np.frombuffer(i_vecs.as_buffer(), np.float64).reshape(-1, rank)
                best.offer(i_ids.values.to_numpy(), items, starts.values.to_numpy())
        if best is not None:
            yield best.candidates()

    return score


def cluster_items(items: DataFrame, n_clusters: int, iterations: int, seed: int) -> DataFrame:
    """``cluster, id, features`` for each item, with clusters from k-means."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = items.select("id", "features", array_to_vector("features").alias("_v"))
    # k-means passes over its input once per iteration; keep it cached for
    # the fit only (a lost block is recomputed from the plan)
    fit_input = vectors.select("_v").persist()
    try:
        model = KMeans(k=n_clusters, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=iterations).fit(fit_input)
    finally:
        fit_input.unpersist()
    return model.transform(vectors).select("cluster", "id", "features")


def approximate_top_k(
    user_factors: DataFrame,
    item_factors: DataFrame,
    rank: int,
    k: int = 10,
    n_clusters: int | None = None,
    spread: float = 3.5,
    kmeans_iterations: int = 5,
    user_block: int = 4096,
    broadcast_limit: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Approximate top-``k`` items per user, best first.

    ``user_id, rank, item_id, score`` for every user with a valid vector,
    ranks ``1 .. min(k, valid items)``, distinct items, exact scores.
    ``n_clusters`` defaults to the square root of the catalogue size.
    """
    users = valid_factors(user_factors, rank)
    items = valid_factors(item_factors, rank)
    n_items = items.count()
    if n_items == 0:
        return user_factors.sparkSession.createDataFrame([], "user_id bigint, rank int, item_id bigint, score double")
    n_clusters = min(n_clusters or round(math.sqrt(n_items)), n_items)

    clustered = items.withColumn("cluster", F.lit(0))
    if n_clusters > 1:
        clustered = cluster_items(items, n_clusters, kmeans_iterations, seed)
    clustered = clustered.select("cluster", "id", "features").repartitionByRange("cluster", "id")
    blocks = clustered.sortWithinPartitions("cluster", "id").mapInArrow(_clustered_blocks, CLUSTERED_BLOCK_SCHEMA)
    item_side = place_blocks(blocks, items, rank, broadcast_limit)

    pairs = user_blocks(users, rank, user_block).crossJoin(
        item_side.select(F.col("ids").alias("i_ids"), "starts", F.col("vecs").alias("i_vecs"))
    )
    return keep_top_k(pairs.mapInArrow(_score_clusters(rank, k, spread), CANDIDATE_SCHEMA), k)
