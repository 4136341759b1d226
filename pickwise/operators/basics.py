"""Small general transformations used by reports around the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def square_values(df: DataFrame, column: str, out: str) -> DataFrame:
    """Each value next to its square as a 64-bit integer.

    One output row per input row.  The multiplication is done in ``bigint``
    so ``46341`` squares to ``2147488281`` instead of wrapping, and a square
    that does not fit 64 bits becomes null instead of raising.
    """
    v = F.col(column).cast("bigint")
    return df.select(v.alias(column), F.try_multiply(v, v).alias(out))


def override_defaults(
    defaults: DataFrame, overrides: DataFrame, key: str, value: str
) -> DataFrame:
    """Every default row, with its value replaced where an override exists.

    A left outer join keeps every key of ``defaults``; keys found only in
    ``overrides`` are ignored.  Columns ``key, value``.
    """
    o = overrides.select(F.col(key), F.col(value).alias("_override"))
    return defaults.select(key, value).join(o, on=key, how="left").select(
        key, F.coalesce(F.col("_override"), F.col(value)).alias(value)
    )


def write_key_value_lines(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write each row as a text line ``<key> <value>`` into folder ``path``.

    Each task writes its own part file, so the write is as parallel as the
    data; the folder is replaced as a whole.
    """
    df.select(F.concat_ws(" ", F.col(key).cast("string"), F.col(value).cast("string"))).write.mode(
        "overwrite"
    ).text(path)
