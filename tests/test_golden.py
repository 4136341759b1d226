"""The hand-worked five-user case through every stage of the batch job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from golden import CELLS, EXPECTED_PACKED, TS, golden_inputs
from pickwise.operators import topk
from pickwise.plans.batch import RecommendationRun
from pickwise.plans.publish import publish_run


def test_packed_output(spark):
    run = RecommendationRun(golden_inputs(spark), k=3)
    got = {r.user_key: r.packed for r in run.packed.collect()}
    assert got == EXPECTED_PACKED


def test_stage_counts(spark):
    run = RecommendationRun(golden_inputs(spark), k=3)
    assert sorted(r.item_key for r in run.eligible.collect()) == ["A", "B", "C", "C", "F"]
    assert run.top_k.count() == 15
    assert run.resolved.count() == 11
    assert run.scored_row_count().first().n == 11


def test_last_pick_is_the_worst_of_the_top_k(spark):
    run = RecommendationRun(golden_inputs(spark), k=3)
    last = {r.user_id: r.item_id for r in topk.last_rec(run.top_k, run.valid_users).collect()}
    assert last == {1: 30, 2: 50, 3: 10, 4: 40, 5: 30}


def test_k_above_item_count_returns_every_item(spark):
    run = RecommendationRun(golden_inputs(spark), k=10)
    counts = {r.user_id: r["count"] for r in run.top_k.groupBy("user_id").count().collect()}
    assert counts == {1: 6, 2: 6, 3: 6, 4: 6, 5: 6}


def test_audit_matches_model_ids_as_text(spark):
    from pickwise.operators import lists

    run = RecommendationRun(golden_inputs(spark), k=3)
    allow = spark.createDataFrame([("30 promo",), ("010",)], "line string")
    last = topk.last_rec(run.top_k, run.valid_users)
    audit = last.select(F.col("item_id").cast("string").alias("item_key"), "user_id").join(
        lists.key_lines(allow), "item_key"
    )
    assert sorted(r.user_id for r in audit.collect()) == [1, 5]


def test_publish_replaces_written_users_and_keeps_the_rest(spark, tmp_path):
    old = spark.createDataFrame(
        [("u1", "recommendation", "product", "old", TS), ("u9", "recommendation", "product", "old", TS)],
        CELLS,
    )
    inputs = golden_inputs(spark, store_cells=old)
    store = str(tmp_path / "store")
    table = publish_run(inputs, store, run_id=1, run_ts=dt.datetime(2026, 2, 1))
    got = {r.row_key: r.value for r in table.collect()}
    assert got == {**EXPECTED_PACKED, "u9": "old"}
    # a rerun of the same run changes nothing
    again = publish_run(inputs, store, run_id=1, run_ts=dt.datetime(2026, 2, 1))
    assert sorted(again.collect()) == sorted(table.collect())
