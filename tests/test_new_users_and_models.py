"""Vectors for new users against a plain solver, and the choice between two models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from pickwise import jobs
from pickwise.operators import new_users
from pickwise.plans.inputs import RecInputs
from pickwise.plans.models import ModelStore
from pickwise.plans.store import CellStore
from pickwise.sources.model import load_factor_model


def test_vectors_equal_those_of_a_plain_solver(spark):
    rng = np.random.default_rng(3)
    items = {k: rng.normal(size=4) for k in range(30)}
    ratings = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 12, 300), rng.integers(0, 33, 300), rng.integers(1, 11, 300) / 2)]
    ratings += [(50, 3, 4.0), (50, 3, 4.0), (51, 3, None), (51, 4, 99.0), (52, 32, 3.0)]  # one twice, and users without a usable one
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in items.items()], "id bigint, features array<double>")
    known = spark.createDataFrame([(0, [1.0] * 4)], vectors.schema)
    table = spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating double").repartition(3)
    found = {x.id: x.features for x in new_users.fit_new_users(table, known, vectors, 4, 0.1).collect()}
    assert set(found) == {*range(1, 12), 50}
    for user, features in found.items():
        own = [(items[i], r) for u, i, r in ratings if u == user and i in items]
        v, r = np.array([x for x, _ in own]), np.array([x for _, x in own])
        # the penalty as further ratings of 0
        v, r = np.vstack([v, np.sqrt(0.1 * len(own)) * np.eye(4)]), np.append(r, np.zeros(4))
        assert np.allclose(features, np.linalg.lstsq(v, r, rcond=None)[0])
    with pytest.raises(ValueError, match="penalty"):
        new_users.fit_new_users(table, known, vectors, 4, 0)


def test_new_users_get_picks_and_published_lists(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    path = str(tmp_path / "store")
    rows = jobs.recommend_new_users(spark, folder, store_path=path).collect()
    scored = {x.user_key for x in jobs.resolve_users(spark, folder).collect()}
    assert rows and rows[0].asDict().keys() == {"user_key", "rank", "item_key", "score"}
    assert not scored & {x.user_key for x in rows}
    inputs = RecInputs.from_folder(spark, folder)
    before = {tuple(x[:3]): x.value for x in jobs.current_store_cells(spark, folder).select("row_key", "family", "qualifier", "value").collect()}
    after = {tuple(x[:3]): x.value for x in CellStore(spark, path).current().select("row_key", "family", "qualifier", "value").collect()}
    lists = {(x.user_key, "recommendation", "product") for x in rows}
    assert {k for k, v in after.items() if before.get(k, "none") != v} <= lists <= set(after)
    assert set(before) <= set(after) and inputs.model.rank == 16


def test_a_model_is_replaced_only_by_a_better_one(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    true = {"user": rng.uniform(0.5, 1.2, (40, 2)), "item": rng.uniform(0.5, 1.2, (25, 2))}
    factors = "id bigint, features array<double>"

    def table(side, noise):
        rows = [(k, (v + rng.normal(0, noise, 2)).tolist()) for k, v in enumerate(true[side])]
        return spark.createDataFrame(rows, factors)

    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 12, 1)
    ratings = [
        (u, i, float(true["user"][u] @ true["item"][i]), new if (u + i) % 4 == 0 else old if u % 5 else None)
        for u in range(40) for i in range(25)
    ]
    ratings += [(0, 0, None, new), (1, 1, 99.0, new), (99, 1, 3.0, new)]
    folder = tmp_path / "in"
    spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating double, rated_at timestamp").write.parquet(str(folder / "ratings.parquet"))
    spark.createDataFrame([("c", "1", 2)], "class string, version string, rank int").write.parquet(str(folder / "model_metadata.parquet"))
    for side in true:
        table(side, 1.0).write.parquet(str(folder / f"{side}_factors.parquet"))

    path = str(tmp_path / "models")
    [first] = jobs.promote_retrained_model(spark, str(folder), models_path=path).collect()
    usable = sum(t is new and r is not None and 0.5 <= r <= 5 and u < 99 for u, _, r, t in ratings)
    assert first.n == usable and first.promoted and first.candidate_rmse < 0.5 * first.current_rmse
    used = ModelStore(spark, path).current_path()
    # the same data again: the new model isn't better than its equal
    again = jobs.promote_retrained_model(spark, str(folder), models_path=path).first()
    assert not again.promoted and ModelStore(spark, path).current_path() == used
    assert load_factor_model(spark, used).users.count() == 40
    # no rating is left to test with
    row = jobs.promote_retrained_model(spark, str(folder), "2030-01-01 00:00:00", path).first()
    assert tuple(row) == (0, None, None, False)
    # a job that stops while it saves a model leaves the old one in use
    monkeypatch.setattr("pickwise.plans.models.save_factor_model", lambda *x: (_ for _ in ()).throw(KeyError))
    with pytest.raises(KeyError):
        jobs.promote_retrained_model(spark, str(folder), models_path=path)
    assert ModelStore(spark, path).current_path() == used
