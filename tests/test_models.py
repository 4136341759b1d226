"""Training, evaluation and approximate scoring of the factor model."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise import jobs
from pickwise.functions.vectors import dot
from pickwise.operators import approx_topk, ratings, topk
from pickwise.plans.inputs import RecInputs
from pickwise.sources.model import load_factor_model, model_rank, save_factor_model


def test_trained_model_beats_item_means_on_held_out_ratings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    used = ratings.usable_ratings(spark.read.parquet(os.path.join(folder, "ratings.parquet")))
    train, hold = used.randomSplit([0.9, 0.1], seed=7)
    rank = model_rank(spark.read.parquet(os.path.join(folder, "model_metadata.parquet")))
    users, items = ratings.train_factors(train, rank)
    means = train.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    scored = (
        hold.join(users.select(F.col("id").alias("user_id"), F.col("features").alias("u")), "user_id")
        .join(items.select(F.col("id").alias("item_id"), F.col("features").alias("i")), "item_id")
        .join(means, "item_id")
        .select((dot("u", "i") - F.col("rating")).alias("e"), (F.col("mean") - F.col("rating")).alias("b"))
    )
    row = scored.agg(F.sqrt(F.avg(F.col("e") ** 2)).alias("model"), F.sqrt(F.avg(F.col("b") ** 2)).alias("base")).first()
    assert row.model <= 0.9 * row.base, row


def test_saved_model_round_trip(spark, data_dir, tmp_path):
    inputs = RecInputs.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    m = inputs.model
    path = str(tmp_path / "model")
    save_factor_model(spark, path, m.rank, m.users, m.items)
    back = load_factor_model(spark, path)
    assert back.rank == m.rank
    # repr keeps NaN elements comparable
    assert sorted(map(repr, back.users.collect())) == sorted(map(repr, m.users.collect()))
    assert sorted(map(repr, back.items.collect())) == sorted(map(repr, m.items.collect()))


def test_bad_model_header_is_rejected(spark):
    for rows in ([], [("c", "1.0", 0)], [("c", "1.0", 4), ("c", "1.0", 4)]):
        header = spark.createDataFrame(rows, "class string, version string, rank int")
        with pytest.raises(ValueError):
            model_rank(header)


def test_train_job_returns_rank_length_vectors(spark, data_dir):
    out = jobs.train_factor_model(spark, os.path.join(data_dir, "sf0.001"))
    rows = out.collect()
    assert {r.side for r in rows} == {"user", "item"}
    assert all(len(r.features) == 16 for r in rows)
    assert out.groupBy("side", "id").count().where("count > 1").count() == 0


def test_approximate_recall(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    m = RecInputs.from_folder(spark, folder).model
    k = 10
    approx = approx_topk.approximate_top_k(m.users, m.items, m.rank, k).collect()
    exact = jobs.recommend_top_k(spark, folder, k=k).collect()
    exact_pairs = {(r.user_id, r.item_id) for r in exact}
    hits = sum((r.user_id, r.item_id) in exact_pairs for r in approx)
    assert hits >= 0.95 * len(approx)
    # every scorable user gets min(k, items) distinct items with ranks 1..n
    per_user = {}
    for r in approx:
        per_user.setdefault(r.user_id, []).append(r)
    assert set(per_user) == {r.user_id for r in exact}
    for rows in per_user.values():
        assert sorted(r.rank for r in rows) == list(range(1, k + 1))
        assert len({r.item_id for r in rows}) == k
        scores = [r.score for r in sorted(rows, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


def test_item_rating_counts_text_output(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "counts")
    jobs.write_item_rating_counts(spark, folder, out)
    lines = {tuple(r.value.split(" ")) for r in spark.read.text(out).collect()}
    want = {(str(r.item_id), str(r.n_ratings)) for r in jobs.item_rating_counts(spark, folder).collect()}
    assert lines == want


def test_approximate_with_fewer_items_than_k(spark):
    users = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.5]), (4, None)], "id bigint, features array<double>"
    )
    items = spark.createDataFrame(
        [(10, [1.0, 1.0]), (11, [2.0, -1.0]), (12, [0.5, 3.0]), (13, [float("nan"), 1.0])],
        "id bigint, features array<double>",
    )
    got = approx_topk.approximate_top_k(users, items, 2, k=10, n_clusters=2).collect()
    per_user = {}
    for r in got:
        per_user.setdefault(r.user_id, []).append(r)
    assert set(per_user) == {1, 2, 3}
    for uid, rows in per_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3]
        assert sorted(r.item_id for r in rows) == [10, 11, 12]
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_approximate_skips_distant_clusters():
    rng = np.random.default_rng(3)
    centres, cluster = rng.normal(size=(50, 8)), np.repeat(np.arange(50), 40)
    items = centres[cluster] + 0.1 * rng.normal(size=(2000, 8))
    users = centres[rng.integers(0, 50, 100)]
    best = approx_topk.BestItems(np.arange(100), users, k=5, spread=3.5)
    for block in (slice(0, 1000), slice(1000, 2000)):
        best.offer(np.arange(2000)[block], items[block], np.arange(0, 1000, 40))
    exact = np.argsort(-(users @ items.T), axis=1)[:, :5]
    hits = sum(len(set(a) & set(b)) for a, b in zip(best.items.tolist(), exact.tolist()))
    assert hits >= 0.95 * exact.size
    assert best.scored_pairs < 0.25 * len(users) * len(items)


def test_approximate_path_for_large_catalogues(spark, data_dir):
    m = RecInputs.from_folder(spark, f"{data_dir}/sf0.001").model
    exact = {(r.user_id, r.item_id) for r in topk.recommend_top_k(m.users, m.items, m.rank, 5).collect()}
    got = approx_topk.approximate_top_k(m.users, m.items, m.rank, 5, user_block=50, broadcast_limit=0).collect()
    assert len(got) == len(exact)
    assert sum((r.user_id, r.item_id) in exact for r in got) >= 0.95 * len(exact)
