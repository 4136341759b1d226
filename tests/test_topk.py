"""Blocked top-k against a brute force over every pair."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from pickwise.functions.vectors import dot
from pickwise.operators import topk
from pickwise.operators.topk import item_blocks, promising_pairs, recommend_top_k, shortest_useful, user_blocks, without_spare_copies
from pickwise.session import passing_work_tables


def brute_force(users, items, rank, k):
    """Every pair scored with the SQL dot product, then ranked."""
    u = users.where(F.size("features") == rank).select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    i = items.where(F.size("features") == rank).select(F.col("id").alias("item_id"), F.col("features").alias("i"))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    return (
        u.crossJoin(i).select("user_id", "item_id", dot("u", "i").alias("score"))
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("user_id", "rank", "item_id", "score")
    )


def random_factors(spark, n, rank, seed, dup_every=0, start=0):
    rnd = random.Random(seed)
    rows = []
    for j in range(n):
        vec = [round(rnd.uniform(-1, 1), 3) for _ in range(rank)]
        if dup_every and j % dup_every == 1:
            vec = list(rows[-1][1])  # an exact copy: equal scores for every user
        rows.append((start + j * 7 + rnd.randint(0, 5), vec))
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def test_matches_brute_force_across_many_blocks(spark):
    users = random_factors(spark, 60, 4, seed=1)
    items = random_factors(spark, 45, 4, seed=2, dup_every=5)
    got = recommend_top_k(users, items, 4, k=5, user_block=7, item_block=4)
    want = brute_force(users, items, 4, 5)
    assert sorted(got.collect()) == sorted(want.collect())


def test_ties_go_to_the_lower_item_id(spark):
    users = spark.createDataFrame([(1, [1.0, 1.0]), (2, [-1.0, 0.5])], "id bigint, features array<double>")
    items = spark.createDataFrame(
        [(9, [1.0, 0.0]), (3, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0, 0.0])], "id bigint, features array<double>"
    )
    got = recommend_top_k(users, items, 2, k=2, item_block=2)
    assert [(r.rank, r.item_id) for r in got.where("user_id = 1").orderBy("rank").collect()] == [(1, 3), (2, 5)]
    assert sorted(got.collect()) == sorted(brute_force(users, items, 2, 2).collect())


def test_invalid_vectors_take_no_part(spark):
    users = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0])], "id bigint, features array<double>"
    )
    items = spark.createDataFrame(
        [(10, [1.0, 0.0]), (11, [float("inf"), 0.0]), (12, [None, 1.0]), (13, [0.5, 0.5]), (14, [2.0, 0.0, 1.0])],
        "id bigint, features array<double>",
    )
    got = recommend_top_k(users, items, 2, k=3).collect()
    assert {r.user_id for r in got} == {1}
    assert [r.item_id for r in sorted(got, key=lambda r: r.rank)] == [10, 13]


def test_empty_catalogue_gives_no_rows(spark):
    users = random_factors(spark, 5, 3, seed=3)
    items = spark.createDataFrame([], "id bigint, features array<double>")
    assert recommend_top_k(users, items, 3, k=3).count() == 0


def test_plan_keeps_python_to_the_block_multiply(spark):
    users = random_factors(spark, 20, 3, seed=4)
    items = random_factors(spark, 20, 3, seed=5)
    plan = recommend_top_k(users, items, 3, k=2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan


def test_large_catalogue_path_matches(spark):
    """With broadcasting ruled out, item blocks are written and paired by a
    partitioned Cartesian product; the result must not change."""
    users = random_factors(spark, 40, 4, seed=6)
    items = random_factors(spark, 30, 4, seed=7, dup_every=4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = recommend_top_k(users, items, 4, k=3, user_block=6, item_block=5)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" in plan
        assert sorted(got.collect()) == sorted(brute_force(users, items, 4, 3).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_equal_vectors_beyond_k_are_left_out():
    items = np.array([[1.0, 2.0], [3.0, 4.0], [1.0, 2.0], [1.0, 2.0], [3.0, 4.0], [0.0, 5.0]])
    assert without_spare_copies(items, 1).tolist() == [0, 1, 5]
    assert without_spare_copies(items, 2).tolist() == [0, 1, 2, 4, 5]


def test_zero_users_get_the_lowest_items(spark):
    items = random_factors(spark, 60, 3, seed=8)
    users = spark.createDataFrame([(1, [0.0] * 3), (2, [0.5, 0.0, -1.0])], "id bigint, features array<double>")
    for k in (3, 20):  # both ways of picking the best columns
        got = recommend_top_k(users, items, 3, k=k, item_block=40)
        assert sorted(got.collect()) == sorted(brute_force(users, items, 3, k).collect())


def test_item_blocks_that_cannot_matter_are_skipped(spark):
    """Lengths fall by half from item to item, so most users need few blocks."""
    rnd = random.Random(9)
    items = [(k, [rnd.uniform(0.5, 1) * 0.5 ** (k % 40) for _ in range(4)]) for k in range(80)]
    users = [(k, [rnd.uniform(0.1, 1) for _ in range(4)]) for k in range(50)]
    users += [(60, [0.0] * 4), (61, [-1.0] * 4), (62, [1e-170] * 4)]
    users, items = (spark.createDataFrame(x, "id bigint, features array<double>") for x in (users, items))
    got = recommend_top_k(users, items, 4, k=3, user_block=5, item_block=5, broadcast_limit=0)
    assert sorted(got.collect()) == sorted(brute_force(users, items, 4, 3).collect())

    placed = item_blocks(items, 4, 5, broadcast_limit=0)
    pairs = promising_pairs(user_blocks(users.where("id < 60"), 4, 5), placed, 4, 3, 5)
    every = pairs.select("u_ids").distinct().count() * placed.count()
    assert placed.count() >= 16 and pairs.count() < every / 3


def test_item_blocks_are_full_whatever_the_shuffle_partitions(spark):
    items = random_factors(spark, 200, 3, seed=12)
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert item_blocks(items, 3, 50, broadcast_limit=0).count() <= 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_ties_reach_into_blocks_of_equal_length(spark):
    """Every item scores alike and lies in another block; the lowest ids must win."""
    items = spark.createDataFrame([(100 - k, [3.0, 0.0]) for k in range(30)], "id bigint, features array<double>")
    users = spark.createDataFrame([(1, [0.1, 0.0]), (2, [7.0, 0.0])], "id bigint, features array<double>")
    got = recommend_top_k(users, items, 2, k=2, item_block=2, broadcast_limit=0).collect()
    assert sorted((x.user_id, x.rank, x.item_id) for x in got) == [(1, 1, 71), (1, 2, 72), (2, 1, 71), (2, 2, 72)]


def test_no_bound_is_drawn_from_numbers_out_of_range():
    items = np.array([[2.0, 0.0], [1.0, 0.0]])
    users = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 0.0], [1e-170, 0.0], [1e200, 0.0]])
    found = shortest_useful(users, items, 2)
    assert 0.999999 < found[0] <= 1 and np.isneginf(found[1:]).all()
    assert np.isneginf(shortest_useful(users, items, 3)).all()


def test_work_tables_go_once_a_result_is_written(spark):
    users, items = random_factors(spark, 20, 3, seed=10), random_factors(spark, 20, 3, seed=11)
    with passing_work_tables(spark):
        placed = item_blocks(items, 3, 5, broadcast_limit=0)
        files = [x.removeprefix("file://") for x in placed.inputFiles()]
        assert files and all(map(os.path.exists, files))
        assert recommend_top_k(users, items, 3, broadcast_limit=0).count() == 60
    assert not any(map(os.path.exists, files))


def test_a_task_keeps_k_items_for_each_user_over_many_item_blocks():
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(300, 4)), rng.normal(size=(200, 4))
    pairs = [
        {"u_ids": list(range(300)), "u_vecs": users.tobytes(), "i_ids": list(range(at, at + 20)), "i_vecs": items[at : at + 20].tobytes()}
        for at in range(0, 200, 20)
    ]
    found = pa.Table.from_batches(topk._score_blocks(4, 3)(iter([pa.RecordBatch.from_pylist(pairs)])))
    assert found.num_rows == 900
    best = np.argsort(-(users @ items.T), axis=1)[:, :3]
    assert found.column("user_id").to_pylist() == np.repeat(range(300), 3).tolist()
    assert found.column("item_id").to_pylist() == best.ravel().tolist()


def test_users_are_packed_by_the_items_they_need_as_they_meet_the_first_block(monkeypatch):
    monkeypatch.setattr(topk, "SORTED_USERS", 200)
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(300, 4)), rng.normal(size=(20, 4))
    first = {"i_ids": list(range(20)), "i_vecs": items.tobytes()}
    pairs = [{"u_ids": list(range(at, at + 50)), "u_vecs": users[at : at + 50].tobytes(), **first} for at in range(0, 300, 50)]
    blocks = pa.Table.from_batches(topk._blocks_by_reach(4, 3, 40)(iter([pa.RecordBatch.from_pylist(pairs)]))).to_pylist()
    assert [len(x["ids"]) for x in blocks] == [40] * 5 + [40, 40, 20]
    assert sorted(k for x in blocks for k in x["ids"]) == list(range(300))
    reach = shortest_useful(users, items, 3)
    for x in blocks:
        assert x["vecs"] == users[x["ids"]].tobytes() and x["bound"] == reach[x["ids"]].min()
    assert all(reach[a["ids"]].max() <= b["bound"] for a, b in zip(blocks[:4], blocks[1:5]))
