"""Column expressions: item keys, tokens, id parsing, number text, vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pickwise.functions import (
    first_token,
    is_valid_vector,
    java_double_text,
    parse_model_id,
    space_tokens,
    vector_problem,
)
from pickwise.operators.basics import square_values

LINES = [
    ("a  b", ["a", "", "b"], "a"),
    (" a", ["", "a"], ""),
    ("a  ", ["a"], "a"),
    ("", [""], ""),
    ("  ", [], ""),
    ("a,b", ["a,b"], "a,b"),
    ("a\tb", ["a\tb"], "a\tb"),
    ("ÖKO-1 Café 🙂", ["ÖKO-1", "Café", "🙂"], "ÖKO-1"),
]


def test_tokens_and_keys(spark):
    df = spark.createDataFrame([(x,) for x, _, _ in LINES], "line string")
    got = {r.line: (r.t, r.k) for r in df.select("line", space_tokens("line").alias("t"), first_token("line").alias("k")).collect()}
    for line, tokens, key in LINES:
        assert got[line] == (tokens, key), line


@pytest.mark.parametrize(
    "text,expected",
    [
        ("7", 7), ("+7", 7), ("007", 7), ("-7", -7), ("2147483647", 2147483647),
        ("-2147483648", -2147483648), (" 7", None), ("7 ", None), ("7.0", None), ("", None),
        ("2147483648", None), ("-2147483649", None), (None, None), ("N/A", None), ("-123x", None),
        ("123\n", None), ("\n123", None), ("99999999999999999999999", None), ("+", None), ("٣", None),
    ],
)
def test_parse_model_id(spark, text, expected):
    row = spark.createDataFrame([(text,)], "v string").select(parse_model_id("v").alias("id")).first()
    assert row.id == expected


def test_java_double_text(spark):
    vals = [3.0, 0.001, 0.0001, 10000000.0, -0.5, 1.2e7, 0.318143]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(java_double_text("x").alias("t")).collect()]
    assert got == ["3.0", "0.001", "1.0E-4", "1.0E7", "-0.5", "1.2E7", "0.318143"]


def test_vector_checks(spark):
    rows = [
        (1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, float("nan")]),
        (6, [float("inf"), 1.0]), (7, [1.0, 2.0, 3.0]), (8, [-0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "id int, features array<double>")
    got = {
        r.id: (r.p, r.v)
        for r in df.select("id", vector_problem("features", 2).alias("p"), is_valid_vector("features", 2).alias("v")).collect()
    }
    assert got == {
        1: (None, True), 2: ("null_vector", False), 3: ("wrong_length", False),
        4: ("null_element", False), 5: ("not_finite", False), 6: ("not_finite", False),
        7: ("wrong_length", False), 8: (None, True),
    }


def test_square_widens_and_nulls_overflow(spark):
    df = spark.createDataFrame([(46341,), (1,), (-3,), (3037000499,), (3037000500,), (None,)], "id bigint")
    got = {r.id: r.sq for r in square_values(df, "id", "sq").collect()}
    assert got[46341] == 2147488281
    assert got[-3] == 9
    assert got[3037000499] == 3037000499 ** 2
    assert got[3037000500] is None
    assert got[None] is None
    assert not math.isnan(float(got[1]))


def test_unrolled_dot_matches_the_sequential_sum(spark):
    import random

    from pickwise.functions.vectors import dot

    rnd = random.Random(3)
    rows = [([rnd.uniform(-1e3, 1e3) for _ in range(5)], [rnd.uniform(-1, 1) for _ in range(5)]) for _ in range(50)]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = df.select(dot("a", "b").alias("x"), dot("a", "b", 5).alias("y")).collect()
    assert all(r.x == r.y for r in got)
    for (a, b), r in zip(rows, got):
        acc = 0.0
        for p, q in zip(a, b):
            acc += p * q
        assert r.y == acc
