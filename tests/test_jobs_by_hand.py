"""Every report of the five-user case (see ``golden``), worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from golden import ALLOW, CELLS, TS, golden_inputs, lookup_cells
from pickwise import jobs

LATE = dt.datetime(2024, 12, 31, 23, 59, 59)
# Made up for the test: repeated, late, unusable and unknown ratings.
RATINGS = [(1, 10, 5.0, TS), (1, 10, 4.0, TS), (3, 30, 5.0, TS), (5, 60, None, TS), (9, 10, 3.0, LATE), (2, 20, 9.0, TS)]
STORED = [("u1", "D;1.0;A;2.0;"), ("u9", "B;1.5;")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The case as a folder of tables, with two allow lines that name model ids and a bad user id."""
    path = tmp_path_factory.mktemp("by-hand")
    stored = [(key, "recommendation", "product", value, TS) for key, value in STORED]
    case = golden_inputs(spark, allow=[*ALLOW, "30 promo", "010"], store_cells=spark.createDataFrame(stored, CELLS))
    metadata, users, items = case._model_parts
    tables = {
        "allow_list": case.allow,
        "deny_list": case.deny,
        "campaign_list": case.campaign,
        "item_lookup_cells": case.item_cells,
        "user_lookup_cells": case.user_cells.unionByName(lookup_cells(spark, [("u8", "x1")])),
        "rec_store_cells": case.store_cells,
        "model_metadata": metadata,
        "user_factors": users,
        "item_factors": items,
        "ratings": spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double, rated_at timestamp"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


EXPECTED = {
    "campaign_targets": [("u1", "C", 3, 1), ("u2", "C", 1, 1), ("u3", "C", 1, 1)],
    "recommended_item_counts": [("A", 2, 2, 1), ("B", 2, 2, 2), ("C", 3, 6, 1), ("F", 1, 1, 1)],
    "users_without_recs": [],
    "stored_recs_with_denied_items": [("u1", 1, "D"), ("u9", 1, "B")],
    "unknown_list_keys": [("Z", 1, "no_cell"), ("30", 1, "no_cell"), ("010", 1, "no_cell")],
    "lookup_model_gaps": [("user", 9, "no_vector"), ("user", 5, "no_key")],
    "shared_lookup_ids": [],
    "invalid_lookup_cells": [("user", "u8", "x1", TS)],
    "tied_item_vectors": [],
    "eligible_first_top_k": [
        (1, 1, 10, "A", 5.0), (1, 2, 20, "B", 4.0), (1, 3, 30, "C", 3.0),
        (2, 1, 30, "C", 4.0), (2, 2, 20, "B", 2.0), (2, 3, 10, "A", 0.5),
        (3, 1, 30, "C", 7.0), (3, 2, 20, "B", 6.0), (3, 3, 10, "A", 5.5),
        (4, 1, 60, "F", -0.5), (4, 2, 10, "A", -5.5), (4, 3, 20, "B", -6.0),
        (5, 1, 10, "A", 10.0), (5, 2, 20, "B", 8.0), (5, 3, 30, "C", 6.0),
    ],
    # C is on the allow list twice
    "eligible_last_picks": [(1, 30, "C", 3.0)] * 2 + [(3, 10, "A", 5.5)] + [(5, 30, "C", 6.0)] * 2,
    "recs_keyed_by_last_item": [
        (1, "30", [10, 20, 30], [5.0, 4.0, 3.0]),
        (2, "50", [30, 40, 50], [4.0, 3.0, 2.5]),
        (3, "10", [30, 20, 10], [7.0, 6.0, 5.5]),
        (4, "40", [60, 50, 40], [-0.5, -3.0, -4.0]),
        (5, "30", [10, 20, 30], [10.0, 8.0, 6.0]),
    ],
    # "010" is not the text of id 10
    "last_rec_audit": [("30", 1, "30 promo", 3.0), ("30", 5, "30 promo", 6.0)],
    "score_rated_pairs": [(1, 10, 5.0), (2, 20, 2.0), (3, 30, 7.0), (5, 60, 0.5)],
    # errors 0, 1 and 2
    "evaluate_model_rmse": [(3, (5 / 3) ** 0.5, 1.0)],
    "run_summary": [(5, 5, 4, 11, 4, 0, 1)],
    "segment_coverage": [(None, 5, 4, 4)],
    "item_rating_counts": [(10, 3), (20, 1), (30, 1), (40, 0), (50, 0), (60, 1)],
    "late_rating_share": [(10, 3, 1, 1 / 3), (20, 1, 0, 0.0), (30, 1, 0, 0.0), (60, 1, 0, 0.0)],
    "items_by_model_id": [(10, "A"), (20, "B"), (30, "C"), (30, "C"), (60, "F")],
    "current_lookup_cells": [(key, f"name of {key}", TS) for key in "ABCDEF"],
    "list_conflict_keys": [("B", 1, 1), ("D", 2, 1)],
    "rejected_ratings": [(5, 60, None, TS), (2, 20, 9.0, TS)],
    "pick_outcomes": [
        *((user, rank, item, "published") for user, rank, item in
          [(1, 1, 10), (1, 2, 20), (1, 3, 30), (2, 1, 30), (3, 1, 30), (3, 2, 20), (3, 3, 10), (4, 1, 60)]),
        (2, 2, 40, "denied"), (4, 3, 40, "denied"),
        (2, 3, 50, "not_listed"), (4, 2, 50, "not_listed"),
        *((5, rank, item, "unknown_user") for rank, item in [(1, 10), (2, 20), (3, 30)]),
    ],
    # user 5 has no key
    "campaign_audience": [
        (30, 1, 3, "u3", 7.0), (30, 2, 2, "u2", 4.0), (30, 3, 1, "u1", 3.0), (30, 4, 4, "u4", -7.0),
        (50, 1, 3, "u3", 3.0), (50, 2, 2, "u2", 2.5), (50, 3, 1, "u1", 0.5), (50, 4, 4, "u4", -3.0),
    ],
    # users 1 and 3 like one item each; only two items are liked at all
    "evaluate_top_k": [("model", 2, 2, 2, 2 / 6), ("popular", 2, 2, 2, 2 / 4)],
    "list_entry_history": [
        ("A", "allow", "A", 1, "kept"), ("B", "allow", "B sale", 1, "key_denied_only"), ("C", "allow", "C", 2, "kept"),
        ("D", "allow", "D", 2, "removed"), ("F", "allow", "F", 1, "kept"), ("Z", "allow", "Z", 1, "kept"),
        ("30", "allow", "30 promo", 1, "kept"), ("010", "allow", "010", 1, "kept"),
        ("B", "deny", "B recalled", 1, "no_effect"), ("D", "deny", "D", 1, "removes"),
        ("C", "campaign", "C promo", 1, "promotable"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, folder, name):
    def rounded(row):
        return repr([round(x, 12) if isinstance(x, float) else x for x in row])

    got = getattr(jobs, name)(spark, folder).collect()
    assert Counter(map(rounded, got)) == Counter(map(rounded, EXPECTED[name]))
