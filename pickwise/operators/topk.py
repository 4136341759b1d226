"""Top-k items per user from a matrix-factorisation model.

The score of a (user, item) pair is the dot product of their factor vectors.
Exact top-k needs every pair scored, so the work is users x items x rank;
everything else in the job is small next to it.  The plan is blocked:

1. ``mapInArrow`` packs each partition's valid vectors into blocks of at
   most ``user_block`` / ``item_block`` rows (one row per block holding the
   ids and a dense row-major matrix).  No shuffle is needed to form blocks.
2. Every user block meets every item block.  For each pair a task multiplies
   the two matrices with NumPy (BLAS), in row chunks so that memory per task
   stays bounded whatever the block sizes, and keeps only each user's best
   ``k`` items over the item blocks that follow each other.  So a large
   catalogue doesn't multiply the rows that leave the task.
   Arrow hands the block pairs to Python in batches bounded by
   ``spark.sql.execution.arrow.maxBytesPerBatch``, which the library's own
   sessions and writes set low, so a task holds only a few pairs at a time.
3. A ``row_number`` window keeps the best ``k`` per user across item blocks.
   Catalyst plans it with a partial ``WindowGroupLimit`` before the shuffle,
   so each map task already cuts its output to ``k`` rows per user.

A catalogue too large to broadcast isn't multiplied whole.  Its blocks are
ordered by vector length, and every user first meets the block of the longest
vectors.  No score exceeds the product of the two lengths, so the user's k-th
score there tells how long an item must be to enter the list.  Spark then
pairs only blocks that can matter to each other.

Scores are exact left-to-right sums (the BLAS product only shortlists), so
equal vectors score identically and ties go to the lower item id everywhere:
blocks are sorted by id, the in-block selection breaks equal scores by
position, and the final window orders by ``score desc, item_id asc``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.vectors import dot, is_valid_vector
from pickwise.operators.sizing import broadcast_if_small
from pickwise.session import work_table

# The block functions run in Python workers; ship them by value so executors
# need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "ids array<bigint>, vecs binary"
CANDIDATE_SCHEMA = "user_id bigint, item_id bigint, score double"

# Rows of the user matrix multiplied at once inside a task; bounds the score
# buffer to SCORE_CHUNK x item_block doubles.
SCORE_CHUNK = 128

# Users whose best items a task keeps while their block meets one item block after the other.
HELD_USERS = 8192

# Users whom a task sorts at once by the length of the items that they need.
SORTED_USERS = 65536

# Squares of shorter vectors may vanish, so no bound is drawn from them.
SHORTEST = 1e-140


def valid_factors(factors: DataFrame, rank: int) -> DataFrame:
    """Factor rows that can be scored: ``id, features`` with valid vectors."""
    return factors.where(is_valid_vector("features", rank)).select("id", "features")


def _emit_block(ids: list[np.ndarray], mats: list[np.ndarray], bound: float | None) -> pa.RecordBatch:
    all_ids = np.concatenate(ids)
    mat = np.concatenate(mats, axis=0)
    order = np.argsort(all_ids, kind="stable")
    all_ids = all_ids[order]
    mat = np.ascontiguousarray(mat[order])
    block = {
        "ids": pa.array([all_ids], type=pa.list_(pa.int64())),
        "vecs": pa.array([mat.tobytes()], type=pa.binary()),
    }
    if bound is not None:
        block["bound"] = pa.array([bound], type=pa.float64())
    return pa.RecordBatch.from_pydict(block)


def _blockify(rank: int, block_rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        mats: list[np.ndarray] = []
        held, bound = 0, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            bid = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
            feats = batch.column(1)
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            mat = flat.reshape(-1, rank)
            start = 0
            while start < len(bid):
                take = min(block_rows - held, len(bid) - start)
                if held == 0 and batch.num_columns > 2:
                    bound = batch.column(2)[start].as_py()
                ids.append(bid[start : start + take])
                mats.append(mat[start : start + take])
                held += take
                start += take
                if held == block_rows:
                    yield _emit_block(ids, mats, bound)
                    ids, mats, held = [], [], 0
        if held:
            yield _emit_block(ids, mats, bound)

    return pack


def blockify(factors: DataFrame, rank: int, block_rows: int, bound: str | None = None) -> DataFrame:
    """Pack valid factor rows into dense blocks: ``ids, vecs`` per block.

    Blocks are formed within each partition, so this is a narrow
    transformation; each block holds at most ``block_rows`` vectors.  With
    ``bound``, a number that the rows are sorted by, a block also keeps the
    number of its first row under that name.
    """
    if bound is None:
        return factors.select("id", "features").mapInArrow(_blockify(rank, block_rows), BLOCK_SCHEMA)
    blocks = factors.select("id", "features", bound).mapInArrow(_blockify(rank, block_rows), f"{BLOCK_SCHEMA}, bound double")
    return blocks.withColumnRenamed("bound", bound)


def sequential_dot(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed strictly left to right.

    ``((0 + u0*i0) + u1*i1) + ...`` in IEEE double, the same order as the
    SQL expression ``aggregate(zip_with(u, i, (a, b) -> a * b), 0D, ...)``.
    Equal vectors therefore always get bit-identical scores, which keeps
    the tie rule exact.
    """
    acc = np.zeros(users.shape[0], dtype=np.float64)
    for j in range(users.shape[1]):
        acc += users[:, j] * items[:, j]
    return acc


# Up to this k, the best columns are found by k rounds of a row-wise argmax,
# which is several times faster than a partial sort for small k.
ARGMAX_ROUNDS_UP_TO = 16


def without_spare_copies(items: np.ndarray, k: int) -> np.ndarray:
    """Places of the items that fewer than ``k`` equal vectors precede, in order.

    Equal vectors score alike and ties go to the earlier one, so the others
    are in nobody's top ``k``.
    """
    keys = np.ascontiguousarray(items).view(np.dtype((np.void, items.itemsize * items.shape[1]))).ravel()
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return np.sort(order[nth < k])


def select_top(users: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each user's best ``k`` items of one block, best first.

    A BLAS product ranks the items; its rounding differs from the exact
    left-to-right sum by at most ``rank * 2**-53 * |u| * |i|``, so every item
    within four times that margin of the k-th product score is rescored
    exactly and the final choice is made on exact scores, ties going to the
    lower column (= lower item id, as blocks are sorted by id).  A user whose
    vector is zero scores every item alike and gets the first ``k`` columns.

    Returns ``(row, column, score)`` arrays ordered by row, then rank.
    """
    n_rows, n_cols = users.shape[0], items.shape[0]
    kk = min(k, n_cols)
    approx = users @ items.T
    if kk == n_cols:
        rows, cols = np.nonzero(np.ones_like(approx, dtype=bool))
    else:
        every = np.arange(n_rows)
        if kk <= ARGMAX_ROUNDS_UP_TO:
            picked = np.empty((n_rows, kk), dtype=np.int64)
            kth = np.empty(n_rows)
            for j in range(kk):
                best = approx.argmax(axis=1)
                picked[:, j] = best
                kth = approx[every, best]
                approx[every, best] = -np.inf
        else:
            picked = np.argpartition(-approx, kk - 1, axis=1)[:, :kk]
            kth = np.take_along_axis(approx, picked, axis=1).min(axis=1)
            np.put_along_axis(approx, picked, -np.inf, axis=1)
        user_norm = np.sqrt((users * users).sum(axis=1))
        item_norm_max = np.sqrt((items * items).sum(axis=1).max())
        floor = kth - 4.0 * users.shape[1] * 2.0**-53 * user_norm * item_norm_max
        zero = ~users.any(axis=1)
        picked[zero], floor[zero] = np.arange(kk), np.inf
        # picked entries are now -inf; anything left at or above the floor
        # could still beat the k-th pick once scored exactly
        close = np.nonzero((approx >= floor[:, None]).any(axis=1))[0]
        rows = np.repeat(every, kk)
        cols = picked.ravel()
        if len(close):
            r_extra, c_extra = np.nonzero(approx[close] >= floor[close][:, None])
            rows = np.concatenate([rows, close[r_extra]])
            cols = np.concatenate([cols, c_extra])
    exact = sequential_dot(users[rows], items[cols])
    order = np.lexsort((cols, -exact, rows))
    rows, cols, exact = rows[order], cols[order], exact[order]
    first = np.searchsorted(rows, np.arange(n_rows))
    pos = np.arange(len(rows)) - first[rows]
    keep = pos < kk
    return rows[keep], cols[keep], exact[keep]


def _chunks(
    batches: Iterator[pa.RecordBatch], rank: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The users of each block pair in chunks, with the items that can be in a top ``k``.

    Yields user ids, user vectors, item ids and item vectors.
    """
    for batch in batches:
        u_ids_col, u_vecs_col = batch.column("u_ids"), batch.column("u_vecs")
        i_ids_col, i_vecs_col = batch.column("i_ids"), batch.column("i_vecs")
        for r in range(batch.num_rows):
            u_ids = u_ids_col[r].values.to_numpy(zero_copy_only=False)
            i_ids = i_ids_col[r].values.to_numpy(zero_copy_only=False)
            if len(u_ids) == 0 or len(i_ids) == 0:
                continue
            users = np.frombuffer(u_vecs_col[r].as_buffer(), dtype=np.float64).reshape(-1, rank)
            items = np.frombuffer(i_vecs_col[r].as_buffer(), dtype=np.float64).reshape(-1, rank)
            useful = without_spare_copies(items, k)
            i_ids, items = i_ids[useful], items[useful]
            for lo in range(0, len(u_ids), SCORE_CHUNK):
                yield u_ids[lo : lo + SCORE_CHUNK], users[lo : lo + SCORE_CHUNK], i_ids, items


def _best_so_far(best: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of each row among ``row, item id, score``, ties to the lower id."""
    order = np.lexsort((best[1], -best[2], best[0]))
    rows = best[0][order]
    kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return [x[kept] for x in best]


def _score_blocks(rank: int, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A user block mostly meets its item blocks one after the other, so its best are kept until another follows.
        held: dict[bytes, tuple[np.ndarray, list[np.ndarray]]] = {}
        users_held = 0

        def emitted() -> Iterator[pa.RecordBatch]:
            for ids, (rows, items, scores) in held.values():
                columns = [pa.array(ids[rows], pa.int64()), pa.array(items, pa.int64()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["user_id", "item_id", "score"])
            held.clear()

        for u_ids, users, i_ids, items in _chunks(batches, rank, k):
            rows, cols, exact = select_top(users, items, k)
            found, key = [rows, i_ids[cols], exact], u_ids.tobytes()
            if key in held:
                found = _best_so_far([np.concatenate(x) for x in zip(held[key][1], found)], k)
            else:
                if users_held + len(u_ids) > HELD_USERS:
                    yield from emitted()
                    users_held = 0
                users_held += len(u_ids)
            held[key] = u_ids.copy(), found
        yield from emitted()

    return score


def shortest_useful(users: np.ndarray, items: np.ndarray, k: int) -> np.ndarray:
    """How long an item outside ``items`` must be to enter each user's top ``k``.

    Allows for rounding, and keeps items that could tie with the k-th.  It is
    minus infinity where any item may enter: with fewer than ``k`` items, a
    k-th score of zero or less, or numbers too small or large to tell.
    """
    if len(items) < k:
        return np.full(len(users), -np.inf)
    _, _, exact = select_top(users, items, k)
    with np.errstate(all="ignore"):
        length = np.sqrt((users * users).sum(axis=1))
        reach = exact.reshape(len(users), k)[:, -1] / length * (1 - (users.shape[1] + 4) * 2.0**-50)
    return np.where((length > SHORTEST) & (reach > SHORTEST) & np.isfinite(reach), reach, -np.inf)


def _blocks_by_reach(rank: int, k: int, block_rows: int):
    def packed(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        ids, users, reach = map(np.concatenate, zip(*held))
        order = np.argsort(reach, kind="stable")
        for lo in range(0, len(order), block_rows):
            own = order[lo : lo + block_rows]
            yield _emit_block([ids[own]], [users[own]], reach[own[0]])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for u_ids, users, _, items in _chunks(batches, rank, k):
            if n_held + len(users) > SORTED_USERS:
                yield from packed(held)
                held, n_held = [], 0
            held.append((u_ids.copy(), users.copy(), shortest_useful(users, items, k)))
            n_held += len(users)
        if held:
            yield from packed(held)

    return blocks


def pair_blocks(users: DataFrame, item_side: DataFrame) -> DataFrame:
    """Every user block next to every item block.

    This is the blocked form of the all-pairs product that exact top-k
    requires: its row count is (user blocks x item blocks), and each row is
    consumed in one task without ever materialising a pair of single
    vectors.  ``item_blocks`` decides whether the item side is broadcast
    (measured small) or joined as a partitioned Cartesian product.
    """
    return users.crossJoin(item_side.select(F.col("ids").alias("i_ids"), F.col("vecs").alias("i_vecs")))


def promising_pairs(users: DataFrame, item_side: DataFrame, rank: int, k: int, block_rows: int) -> DataFrame:
    """User blocks next to the item blocks that may hold one of their best ``k``.

    ``item_side`` has its blocks' ``longest`` vector length.  Users who need
    items of about the same length share a block; the step that finds these
    lengths packs them anew, as each further step would take another Python
    worker for every task.  The blocks are written once, since the join reads
    them again for each part of the catalogue.
    The one item block that every user meets first is broadcast; its size is
    bounded by the rows of a block.
    """
    first = F.broadcast(item_side.orderBy(F.col("longest").desc()).limit(1))
    met = pair_blocks(users, first).mapInArrow(_blocks_by_reach(rank, k, block_rows), f"{BLOCK_SCHEMA}, bound double")
    blocks = work_table(met.withColumnRenamed("bound", "reach"), "user-blocks")
    return blocks.select(F.col("ids").alias("u_ids"), F.col("vecs").alias("u_vecs"), "reach").join(
        item_side.select(F.col("ids").alias("i_ids"), F.col("vecs").alias("i_vecs"), "longest"),
        F.col("longest") >= F.col("reach"),
    )


def user_blocks(users: DataFrame, rank: int, block_rows: int) -> DataFrame:
    """Valid user vectors in blocks, ``u_ids, u_vecs``, spread evenly over the shuffle partitions.

    So every core gets blocks to multiply whatever the input's file layout.
    Moving a user's vector costs far less than scoring it against the
    catalogue, and hashing on the id keeps the placement deterministic when a
    task is retried.
    """
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blockify(users.repartition(max(parts, 1), "id"), rank, block_rows)
    return blocks.select(F.col("ids").alias("u_ids"), F.col("vecs").alias("u_vecs"))


def block_candidates(
    users: DataFrame,
    items: DataFrame | None,
    rank: int,
    k: int,
    user_block: int = 4096,
    item_block: int = 8192,
    broadcast_limit: int | None = None,
    item_side: DataFrame | None = None,
) -> DataFrame:
    """Each user's best ``k`` items within the item blocks that a task meets.

    ``users`` and ``items`` must already hold only valid vectors; instead of
    ``items``, an already placed ``item_side`` (from ``item_blocks``) can be
    given, so that several scorings against one catalogue pack and measure
    it once.  Returns ``user_id, item_id, score`` with at most ``k`` rows
    per user per item block.
    """
    if item_side is None:
        if items is None:
            raise ValueError("give items or item_side")
        item_side = item_blocks(items, rank, item_block, broadcast_limit)
    pairs = user_blocks(users, rank, user_block)
    if "longest" in item_side.columns:
        pairs = promising_pairs(pairs, item_side, rank, k, user_block)
    else:
        pairs = pair_blocks(pairs, item_side)
    return pairs.mapInArrow(_score_blocks(rank, k), CANDIDATE_SCHEMA)


def item_blocks(
    items: DataFrame, rank: int, item_block: int, broadcast_limit: int | None = None
) -> DataFrame:
    """The catalogue as blocks: broadcast if small, else written in order of vector length.

    Written blocks also have the length of their ``longest`` vector.
    """
    blocks = blockify(items, rank, item_block)
    placed = broadcast_if_small(blocks, F.lit(rank * 8 + 24), limit=broadcast_limit, bound=items)
    if placed is not blocks:
        return placed
    # as many parts as full blocks: each block gives every user up to k candidates
    parts = max(1, -(-items.count() // item_block))
    longest_first = F.col("longest").desc()
    by_length = items.withColumn("longest", F.sqrt(dot("features", "features"))).repartitionByRange(longest_first)
    by_length = by_length.coalesce(parts).sortWithinPartitions(longest_first)
    return work_table(blockify(by_length, rank, item_block, "longest"), "item-blocks")


def place_blocks(blocks: DataFrame, items: DataFrame, rank: int, broadcast_limit: int | None = None) -> DataFrame:
    """``blocks`` of ``items``, broadcast or written, ready to meet every user block.

    The valid item vectors are measured (one aggregate job).  Under the
    session's broadcast threshold the blocks are broadcast, so every user
    partition streams past one in-memory copy.  Above it they are written
    once to the shared work folder and read back: the partitioned Cartesian
    product then reads finished blocks instead of re-running the scan and
    the packing in each of its tasks, and the read-back table's file sizes
    give Spark an honest size for planning.
    """
    placed = broadcast_if_small(blocks, F.lit(rank * 8 + 24), limit=broadcast_limit, bound=items)
    if placed is not blocks:
        return placed
    return work_table(blocks, "item-blocks")


def keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Best ``k`` candidate rows per user, best first, ties to the lower id."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")
    )


def recommend_top_k(
    user_factors: DataFrame,
    item_factors: DataFrame,
    rank: int,
    k: int = 3,
    user_block: int = 4096,
    item_block: int = 8192,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """For every user with a valid vector, the ``k`` best items.

    Returns ``user_id, rank, item_id, score``: rank 1 is best, scores are the
    raw dot products (negative scores count, rated items are not excluded),
    and a user gets every item when there are fewer than ``k``.  Ids whose
    vectors are invalid take no part.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    users = valid_factors(user_factors, rank)
    items = valid_factors(item_factors, rank)
    cands = block_candidates(users, items, rank, k, user_block, item_block, broadcast_limit)
    return keep_top_k(cands, k)


def last_rec(top_k: DataFrame, valid_users: DataFrame) -> DataFrame:
    """Each user's lowest-ranked pick: ``user_id, rank, item_id, score``.

    ``valid_users`` holds the ids of users with valid vectors; a user with no
    picks (an empty catalogue) gets nulls.  The top-k result arrives
    partitioned by user, so the aggregation reuses that partitioning.
    """
    last = top_k.groupBy("user_id").agg(
        F.max_by(F.struct("rank", "item_id", "score"), F.col("rank")).alias("_last")
    )
    return valid_users.select(F.col("id").alias("user_id")).join(last, "user_id", "left").select(
        "user_id",
        F.col("_last.rank").alias("rank"),
        F.col("_last.item_id").alias("item_id"),
        F.col("_last.score").alias("score"),
    )


def recs_keyed_by_last_item(top_k: DataFrame, valid_users: DataFrame) -> DataFrame:
    """Each user's whole list keyed by the text of its last item id.

    ``user_id, item_key, item_ids, scores`` with the lists in rank order.
    A group holds at most ``k`` rows, so collecting it is bounded.
    """
    grouped = top_k.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias("_recs")
    )
    return (
        valid_users.select(F.col("id").alias("user_id"))
        .join(grouped, "user_id", "left")
        .select(
            "user_id",
            F.try_element_at(F.col("_recs.item_id"), F.lit(-1)).cast("string").alias("item_key"),
            F.coalesce(F.col("_recs.item_id"), F.array().cast("array<bigint>")).alias("item_ids"),
            F.coalesce(F.col("_recs.score"), F.array().cast("array<double>")).alias("scores"),
        )
    )
