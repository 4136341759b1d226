"""Size-checked broadcasts.

A broadcast join ships one side whole to every executor, so it is only safe
for a side whose size is known to be small.  Catalyst cannot estimate the
size of derived tables (aggregates over joins), and AQE decides only after
both sides have been shuffled, which for a join against billions of picks is
the shuffle we want to avoid.  ``broadcast_if_small`` measures the side once
and marks it for broadcast only under the session's broadcast threshold;
above it the join stays a shuffled sort-merge join with AQE's skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 10 * 1024 * 1024


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (-1 disables broadcasts)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_THRESHOLD))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def broadcast_if_small(
    df: DataFrame,
    row_bytes: Column,
    limit: int | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under ``limit``.

    ``row_bytes`` gives one row's size.  The measurement is one aggregate
    job, over ``df`` itself or, when ``bound`` is given, over a cheaper table
    whose measured size is known to bound ``df``'s (for example the input
    rows a derived table is made from, each producing at most one row no
    larger than ``row_bytes``).
    """
    limit = broadcast_limit(df) if limit is None else limit
    if limit < 0:
        return df
    measured = df if bound is None else bound
    size = measured.agg(F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")).first()["b"]
    return F.broadcast(df) if size <= limit else df
