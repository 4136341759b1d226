"""A five-user case small enough to work out by hand.

Items 10..60 map to keys A..F; users 1..4 map to u1..u4, user 5 has no key
and key u9 has no vector.  Allow lines A, 'B sale', C, C, D, D, F, Z and deny
lines 'B recalled', D: B stays (different line), both Ds go, Z has no id.
"""

from __future__ import annotations

import datetime as dt

from pickwise.plans.inputs import RecInputs

ITEMS = [(10, [5.0, 0.5], "A"), (20, [4.0, 2.0], "B"), (30, [3.0, 4.0], "C"),
         (40, [1.0, 3.0], "D"), (50, [0.5, 2.5], "E"), (60, [0.25, 0.25], "F")]
USERS = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [-1.0, -1.0]), (5, [2.0, 0.0])]
USER_KEYS = [("u1", 1), ("u2", 2), ("u3", 3), ("u4", 4), ("u9", 9)]
ALLOW = ["A", "B sale", "C", "C", "D", "D", "F", "Z"]
DENY = ["B recalled", "D"]
EXPECTED_PACKED = {
    "u1": "A;5.0;B;4.0;C;3.0;C;3.0;",
    "u2": "C;4.0;C;4.0;",
    "u3": "C;7.0;C;7.0;B;6.0;A;5.5;",
    "u4": "F;-0.5;",
}
TS = dt.datetime(2026, 1, 1)
CELLS = "row_key string, family string, qualifier string, value string, ts timestamp"


def lookup_cells(spark, pairs):
    rows = [(k, "lookup", "lookup_id", str(v), TS) for k, v in pairs]
    # other columns of the same table that lookups must ignore
    rows += [(k, "meta", "name", f"name of {k}", TS) for k, _ in pairs]
    return spark.createDataFrame(rows, CELLS)


def golden_inputs(spark, allow=ALLOW, deny=DENY, store_cells=None) -> RecInputs:
    lines = "line string"
    meta = spark.createDataFrame([("m", "1.0", 2)], "class string, version string, rank int")
    users = spark.createDataFrame(USERS, "id bigint, features array<double>")
    items = spark.createDataFrame([(i, f) for i, f, _ in ITEMS], "id bigint, features array<double>")
    return RecInputs(
        spark=spark,
        allow=spark.createDataFrame([(x,) for x in allow], lines),
        deny=spark.createDataFrame([(x,) for x in deny], lines),
        item_cells=lookup_cells(spark, [(k, i) for i, _, k in ITEMS]),
        user_cells=lookup_cells(spark, USER_KEYS),
        _model_parts=(meta, users, items),
        campaign=spark.createDataFrame([("C promo",), ("E promo",)], lines),
        store_cells=store_cells,
    )
