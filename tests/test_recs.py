"""Packing, unpacking and comparing recommendation strings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pickwise import jobs
from pickwise.operators import recs


def test_pack_then_unpack_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    packed = jobs.batch_recommendations(spark, folder).select(
        F.col("user_key").alias("row_key"), F.col("packed").alias("value")
    )
    entries, rejects = recs.parse_stored_recs(packed)
    assert rejects.count() == 0
    grouped = {r.user_key: [(e.item_key, e.score) for e in r.recs] for r in jobs.group_recs(spark, folder).collect()}
    parsed = {}
    for r in sorted(entries.collect(), key=lambda r: (r.row_key, r.pos)):
        parsed.setdefault(r.row_key, []).append((r.item_key, r.score))
    assert parsed == grouped


def test_malformed_values_are_rejected(spark):
    # made-up stored values, some deliberately corrupted
    rows = [("a", "K1;0.5;K2;1.0E-4;"), ("b", ""), ("c", "K1;0.5;K2;"), ("d", "K1;x;"),
            ("e", None), ("f", "K1;-1.2E7"), ("g", ";")]
    df = spark.createDataFrame(rows, "row_key string, value string")
    entries, rejects = recs.parse_stored_recs(df)
    got = sorted((r.row_key, r.pos, r.item_key, r.score) for r in entries.collect())
    assert got == [("a", 1, "K1", 0.5), ("a", 2, "K2", 1e-4), ("f", 1, "K1", -1.2e7)]
    assert sorted(r.row_key for r in rejects.collect()) == ["c", "d", "g"]


def test_change_status(spark):
    new = spark.createDataFrame(
        [("u1", "A;1.0;"), ("u2", "A;1.0;B;2.0;"), ("u3", "A;0.30000000000000004;")], "user_key string, packed string"
    )
    old = spark.createDataFrame(
        [("u2", "A;1.0;"), ("u3", "A;0.3;"), ("u4", "Z;1.0;")], "row_key string, value string"
    )
    got = {r.user_key: r.status for r in recs.rec_changes(new, old).collect()}
    assert got == {"u1": "new", "u2": "changed", "u3": "unchanged", "u4": "stale"}


def test_change_report_partitions_both_sides(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    report = jobs.rec_changes_vs_store(spark, folder).collect()
    new = {r.user_key: r.packed for r in jobs.batch_recommendations(spark, folder).collect()}
    stored = {
        r.row_key: r.value
        for r in jobs.current_store_cells(spark, folder).collect()
        if (r.family, r.qualifier) == (recs.REC_FAMILY, recs.REC_QUALIFIER)
    }
    by_status = {}
    for r in report:
        by_status.setdefault(r.status, set()).add(r.user_key)
        assert r.old_value == stored.get(r.user_key)
        assert r.new_value == new.get(r.user_key)
    assert len(report) == len({r.user_key for r in report}) == len(set(new) | set(stored))
    assert by_status.get("new", set()) == set(new) - set(stored)
    assert by_status.get("stale", set()) == set(stored) - set(new)
    both = by_status.get("unchanged", set()) | by_status.get("changed", set())
    assert both == set(new) & set(stored)


def test_equal_strings_are_unchanged_even_with_a_separator_in_a_key(spark):
    lists = spark.createDataFrame([("A;B;0.5;", "A;B;0.5;"), ("A;0.5;", "B;0.5;")], "a string, b string")
    got = lists.select(recs._same_list(F.col("a"), F.col("b"), 1e-9)).collect()
    assert [r[0] for r in got] == [True, False]
