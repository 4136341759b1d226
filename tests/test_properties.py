"""Property tests: column expressions against plain Python models."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pickwise.functions import first_token, parse_model_id, space_tokens


def java_style_split(line: str) -> list[str]:
    """Split on single spaces and drop trailing empty tokens; '' stays ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_id(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


LINE_CHARS = st.sampled_from(["a", "B", " ", " ", ",", "\t", "é", "-", "1"])
ID_CHARS = st.sampled_from(["0", "1", "7", "9", "+", "-", " ", ".", "\n", "x", "٣"])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(LINE_CHARS, max_size=12), min_size=1, max_size=40))
def test_tokens_and_keys_follow_the_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select("line", space_tokens("line").alias("t"), first_token("line").alias("k")).collect()
    for r in rows:
        assert r.t == java_style_split(r.line)
        assert r.k == r.line.split(" ", 1)[0]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(ID_CHARS, max_size=12)), min_size=1, max_size=40))
def test_id_parsing_follows_the_model(spark, texts):
    df = spark.createDataFrame([(x,) for x in texts], "v string")
    for r in df.select("v", parse_model_id("v").alias("id")).collect():
        assert r.id == model_id(r.v)
