"""Plan shape of the batch job and behaviour under heavy repetition."""

from __future__ import annotations

import os
import re

from golden import EXPECTED_PACKED, golden_inputs
from pickwise import jobs
from pickwise.operators import recs
from pickwise.plans.batch import RecommendationRun


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plan_pushes_filters_and_keeps_python_in_blocks(spark, data_dir):
    df = jobs.batch_recommendations(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(family), IsNotNull(qualifier), EqualTo(family,lookup), EqualTo(qualifier,lookup_id)" in plan
    assert "WindowGroupLimit" in plan


def test_picks_are_shuffled_once_when_the_catalogue_side_is_small(spark, data_dir):
    df = jobs.batch_recommendations(spark, os.path.join(data_dir, "sf0.01"))
    plan = executed_plan(df)
    # the only exchange keyed on user_id feeds the top-k window; the final
    # grouping reuses that partitioning
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L, ", plan)) == 1
    assert not re.search(r"hashpartitioning\(item_id#\d+L, \d+\)", plan)


def test_many_repeats_of_one_allow_line(spark):
    allow = ["C"] * 500 + ["A", "B sale", "F"]
    run = RecommendationRun(golden_inputs(spark, allow=allow), k=3)
    got = {r.user_key: r.packed for r in run.packed.collect()}
    assert got["u2"] == "C;4.0;" * 500
    assert got["u4"] == EXPECTED_PACKED["u4"]
    assert run.resolved.where("user_key = 'u3'").count() == 502
    # folded rows stay one per distinct (user, item key)
    assert run.resolved_folded.count() == 8


def test_entry_cells_have_no_trailing_separator(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cells = jobs.rec_entry_cells(spark, folder).collect()
    resolved = jobs.resolve_users(spark, folder).collect()
    assert len(cells) == len(resolved)
    assert {(c.family, c.qualifier) for c in cells} == {(recs.REC_FAMILY, recs.REC_QUALIFIER)}
    want = sorted((r.user_key, f"{r.item_key};{r.score!r}") for r in resolved)
    got = sorted((c.row_key, c.value) for c in cells)
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, g), (_, w) in zip(got, want):
        gk, gs = g.rsplit(";", 1)
        wk, ws = w.rsplit(";", 1)
        assert gk == wk and abs(float(gs) - float(ws)) <= 1e-9 * abs(float(ws))
