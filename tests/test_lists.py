"""List operators on small, deliberately awkward inputs."""

from __future__ import annotations

from pickwise.operators import lists


def lines(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "line string")


def test_subtract_is_whole_line_and_removes_every_copy(spark):
    allow = lines(spark, ["a", "a", "b", "b", "c x", "c y", "d ", "d"])
    deny = lines(spark, ["b", "c x", "d  ", "e"])
    got = sorted(r.line for r in lists.subtract_lists(allow, deny).collect())
    assert got == ["a", "a", "c y", "d", "d "]


def test_join_lists_gives_every_pair(spark):
    left = lines(spark, ["K one", "K two", "K two", "", " x", "L"])
    right = lines(spark, ["K r1", "K r2", "  ", "l"])
    got = lists.join_lists(left, right, "l", "r").collect()
    assert sum(1 for r in got if r.item_key == "K") == 6
    # blank and leading-space lines share the empty key
    assert sum(1 for r in got if r.item_key == "") == 2
    assert not any(r.item_key in ("L", "l") for r in got)


def test_disjoint_and_is_empty(spark):
    a = lines(spark, ["A 1", "B 2", "B 3"])
    b = lines(spark, ["B x", "C y"])
    row = lists.shared_key_summary(a, b).first()
    assert (row.disjoint, row.shared_keys) == (False, 1)
    row = lists.shared_key_summary(a, lines(spark, ["Z"])).first()
    assert (row.disjoint, row.shared_keys) == (True, 0)
    assert lists.is_empty(lines(spark, [])).first().is_empty is True
    assert lists.is_empty(a).first().is_empty is False


def test_filter_is_literal(spark):
    df = lines(spark, ["a.b", "axb", "A.B", "x a.b", "a.b"])
    assert sorted(r.line for r in lists.filter_lines_containing(df, "a.b").collect()) == ["a.b", "a.b", "x a.b"]


def test_first_lines_orders_by_code_point(spark):
    df = lines(spark, ["b", "Ö", "a", "Z", "a"])
    assert [r.line for r in lists.first_lines(df, 3).collect()] == ["Z", "a", "a"]
    assert lists.first_lines(lines(spark, []), 2).count() == 0


def test_deny_effect_outcomes(spark):
    allow = lines(spark, ["A x", "A x", "B y", "C z"])
    deny = lines(spark, ["A x", "B other"])
    got = {r.outcome: (r.rows, r["keys"]) for r in lists.deny_effect_summary(allow, deny).collect()}
    assert got == {"removed": (2, 1), "key_denied_only": (1, 1), "kept": (1, 1)}


def test_duplicates_per_list(spark):
    got = lists.duplicate_lines({"x": lines(spark, ["a", "a", "b", "a "]), "y": lines(spark, ["a", "b", "b"])})
    assert sorted((r.list_name, r.line, r.copies) for r in got.collect()) == [("x", "a", 2), ("y", "b", 2)]
