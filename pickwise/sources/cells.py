"""Keyed wide-column tables stored as one cell per row.

A cell table has the columns ``row_key, family, qualifier, value, ts``.  A
cell is addressed by ``(row_key, family, qualifier)`` and may hold several
versions; its current value is the version with the latest ``ts``.  Exported
copies of a version are identical rows, so it does not matter which copy
wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_ADDRESS = ("row_key", "family", "qualifier")


def scan_cell_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """All versions of one column (``family:qualifier``) of a cell table.

    The comparison is exact and case-sensitive; the filter reaches the
    Parquet scan as a pushed predicate.
    """
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


def current_cells(
    cells: DataFrame,
    version_order: Sequence[str | Column] = ("ts",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """The current version of every cell: one row per cell address.

    ``version_order`` lists the columns that rank versions, most significant
    first (``ts`` for exported tables; a run number then ``ts`` for the
    result store).  The aggregation is a single ``groupBy`` with ``max_by``,
    which Spark runs as a partial aggregate before the shuffle, so a row key
    with millions of versions is reduced inside each map task instead of
    being sent whole to one reducer.

    Returns ``row_key, family, qualifier, value, ts`` plus ``extra`` columns,
    with the value taken as stored (a null value stays null).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in version_order]
    order_key = order[0] if len(order) == 1 else F.struct(*order)
    payload_cols = ["value", "ts", *extra]
    latest = cells.groupBy(*CELL_ADDRESS).agg(
        F.max_by(F.struct(*payload_cols), order_key).alias("_cur")
    )
    return latest.select(*CELL_ADDRESS, *[F.col(f"_cur.{c}").alias(c) for c in payload_cols])


def current_column(
    cells: DataFrame, family: str, qualifier: str, version_order: Sequence[str] = ("ts",)
) -> DataFrame:
    """Current value of one column for every row key: ``row_key, value, ts``."""
    cur = current_cells(scan_cell_column(cells, family, qualifier), version_order)
    return cur.select("row_key", "value", "ts")


def text_cells(cells: DataFrame) -> DataFrame:
    """A cell table as text, whether it was exported as text or as bytes.

    Bytes are read as UTF-8 and otherwise left as they are; those that are not
    valid become U+FFFD.
    """
    stored_as_bytes = {name for name, kind in cells.dtypes if kind == "binary"}
    return cells.select(
        *(F.make_valid_utf8(F.col(c).cast("string")).alias(c) if c in stored_as_bytes else F.col(c) for c in (*CELL_ADDRESS, "value", "ts"))
    )


def import_cells(exports: dict[str, DataFrame]) -> DataFrame:
    """Every cell version of several exports as text, with the export's name as ``source``.

    A version that was exported more than once is kept once.
    """
    key = ["source", *CELL_ADDRESS, "ts"]
    out = None
    for name, cells in exports.items():
        rows = text_cells(cells).select(F.lit(name).alias("source"), *key[1:], "value")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no exports given")
    return out.dropDuplicates(key)
