"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "model_metadata", "item_factors", "user_factors", "item_lookup_cells", "user_lookup_cells",
    "allow_list", "deny_list", "campaign_list", "rec_store_cells", "ratings",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.{digits}g}")
    return v


def normalise(rows, digits: int = 9) -> Counter:
    """Rows as a multiset, doubles rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, ref_rows, digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the reference."""
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    return a - b, b - a
