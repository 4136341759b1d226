"""Reverse lookups between external keys and model ids.

Item and user lookups are exported as cells of a keyed table: the row key is
the external key and cell ``lookup:lookup_id`` holds the model id as decimal
text.  Only the current version of the cell counts, and an invalid current
value makes the key unresolvable even when an older version was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.ids import parse_model_id
from pickwise.functions.text import first_token
from pickwise.functions.vectors import is_valid_vector
from pickwise.operators.lists import key_lines, subtract_lists
from pickwise.sources.cells import current_column, scan_cell_column

LOOKUP_FAMILY = "lookup"
LOOKUP_QUALIFIER = "lookup_id"


def current_lookup_values(cells: DataFrame) -> DataFrame:
    """Current ``lookup:lookup_id`` cell per row key: ``row_key, value, ts, id``.

    ``id`` is the parsed model id, null when the value is not a valid id.
    """
    cur = current_column(cells, LOOKUP_FAMILY, LOOKUP_QUALIFIER)
    return cur.withColumn("id", parse_model_id("value"))


def decode_lookup(cells: DataFrame, key_name: str, id_name: str) -> DataFrame:
    """External key to model id for every key whose current value is valid.

    Several keys may share one id; each key appears once.
    """
    # parsed before the aggregation, whose state is then two numbers and hashable
    ids = scan_cell_column(cells, LOOKUP_FAMILY, LOOKUP_QUALIFIER).select(
        F.col("row_key").alias(key_name), parse_model_id("value").alias("_id"), "ts"
    )
    current = ids.groupBy(key_name).agg(F.max_by("_id", "ts").alias(id_name))
    return current.where(F.col(id_name).isNotNull())


def decode_item_lookup(cells: DataFrame) -> DataFrame:
    """``item_key, item_id`` from the item lookup cells."""
    return decode_lookup(cells, "item_key", "item_id")


def decode_user_lookup(cells: DataFrame) -> DataFrame:
    """``user_key, user_id`` from the user lookup cells (keys are case-sensitive)."""
    return decode_lookup(cells, "user_key", "user_id")


def invalid_lookup_cells(lookups: dict[str, DataFrame]) -> DataFrame:
    """Quarantine report: current lookup values that are not model ids.

    ``lookups`` maps a lookup name (``item``, ``user``) to its cell table.
    One row per ``(lookup, row_key)``: ``lookup, row_key, value, ts`` with the
    value as stored (a null value stays null).
    """
    out = None
    for name, cells in lookups.items():
        bad = (
            current_lookup_values(cells)
            .where(F.col("id").isNull())
            .select(F.lit(name).alias("lookup"), "row_key", "value", "ts")
        )
        out = bad if out is None else out.unionByName(bad)
    if out is None:
        raise ValueError("no lookups given")
    return out


def eligible_items(allow: DataFrame, deny: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Allow entries that survive the deny list, with their model item ids.

    ``item_lookup`` is a decoded lookup (``item_key, item_id``).  Keys
    without an id drop out; an entry listed ``n`` times gives ``n`` rows.
    Columns ``item_key, line, item_id``.
    """
    return subtract_lists(allow, deny).join(item_lookup, on="item_key", how="inner").select(
        "item_key", "line", "item_id"
    )


def eligible_item_keys(allow: DataFrame, deny: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Eligible entries folded to ``item_id, item_key, copies``.

    The same rows as ``eligible_items``, counted per (id, key): ``copies`` is
    the number of eligible allow rows of the pair.  Allow lines are counted
    per distinct line *before* the deny anti join and the lookup join
    (a partial aggregate, combined map-side), so a line repeated millions of
    times travels as one row and cannot form a hot join key.  Joining picks
    to this table keeps later shuffles at one row per distinct pair; the
    repeats are restored only where a result lists them.
    """
    lines = allow.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    kept = lines.join(deny.select("line").distinct(), on="line", how="left_anti")
    keyed = kept.select(first_token("line").alias("item_key"), "copies")
    return (
        keyed.join(item_lookup, on="item_key", how="inner")
        .groupBy("item_id", "item_key")
        .agg(F.sum("copies").cast("bigint").alias("copies"))
    )


def items_by_model_id(eligible: DataFrame) -> DataFrame:
    """``item_id, item_key`` of every eligible row, repeats kept."""
    return eligible.select("item_id", "item_key")


def shared_lookup_ids(decoded: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Model ids that two or more external keys resolve to.

    ``decoded`` maps a lookup name to ``(table, key column, id column)``.
    One row per ``(lookup, id)`` with at least two keys: ``n_keys`` and the
    keys sorted by code point.  Keys are unique per lookup.  Keys are first
    counted per id (combined map-side); only the keys of shared ids are
    then gathered into arrays, so most ids never build one.
    """
    out = None
    for name, (df, key_col, id_col) in decoded.items():
        keys = df.select(F.col(id_col).alias("id"), F.col(key_col).alias("_key"))
        shared = (
            keys.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("id")
        )
        grouped = (
            keys.join(shared, on="id", how="left_semi")
            .groupBy("id")
            .agg(
                F.count(F.lit(1)).alias("n_keys"),
                F.sort_array(F.collect_list("_key")).alias("row_keys"),
            )
            .select(F.lit(name).alias("lookup"), "id", "n_keys", "row_keys")
        )
        out = grouped if out is None else out.unionByName(grouped)
    if out is None:
        raise ValueError("no lookups given")
    return out


def unknown_list_keys(allow: DataFrame, item_cells: DataFrame) -> DataFrame:
    """Allow-list keys the item lookup cannot resolve, with the reason.

    One row per distinct key without an id: ``item_key, lines, reason``;
    ``reason`` is ``no_cell`` when the key has no lookup cell at all and
    ``bad_value`` when its current value is not an id.  The allow list is
    counted per key first, so the joins see one row per key.
    """
    keys = key_lines(allow).groupBy("item_key").agg(F.count(F.lit(1)).alias("lines"))
    cur = current_lookup_values(item_cells).select(
        F.col("row_key").alias("item_key"), F.col("id"), F.lit(True).alias("has_cell")
    )
    return (
        keys.join(cur, on="item_key", how="left")
        .where(F.col("id").isNull())
        .select(
            "item_key",
            "lines",
            F.when(F.col("has_cell").isNull(), F.lit("no_cell"))
            .otherwise(F.lit("bad_value"))
            .alias("reason"),
        )
    )


def lookup_model_gaps(
    sides: dict[str, tuple[DataFrame, str, DataFrame]], rank: int
) -> DataFrame:
    """Reconcile lookups with factor tables.

    ``sides`` maps ``item``/``user`` to ``(decoded lookup, id column, factors)``.
    One row per ``(side, id, problem)``: ``no_vector`` for a looked-up id
    without a factor row, ``bad_vector`` when its factor row is invalid, and
    ``no_key`` for a factor id (valid or not) that no key resolves to.
    """
    out = None
    for side, (lookup, id_col, factors) in sides.items():
        ids = lookup.select(F.col(id_col).alias("id")).distinct()
        fac = factors.select("id", is_valid_vector("features", rank).alias("valid"))
        looked_up = ids.join(fac, on="id", how="left").where(
            F.col("valid").isNull() | ~F.col("valid")
        )
        gaps = looked_up.select(
            "id",
            F.when(F.col("valid").isNull(), F.lit("no_vector"))
            .otherwise(F.lit("bad_vector"))
            .alias("problem"),
        )
        unkeyed = fac.select("id").join(ids, on="id", how="left_anti").select(
            "id", F.lit("no_key").alias("problem")
        )
        part = gaps.unionByName(unkeyed).select(F.lit(side).alias("side"), "id", "problem")
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no sides given")
    return out
