"""Publishing packed recommendations into the keyed result table.

``publish_run`` is the batch job's entry point: it takes input locations, the
number of picks ``k`` and the result table, creates the table when it is
absent, upserts cell ``recommendation:product`` for every output user and
leaves every other stored cell as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.lookups import invalid_lookup_cells
from pickwise.operators.recs import REC_FAMILY, REC_QUALIFIER, pack_recs
from pickwise.operators.segment_lists import best_liked, lists_for, with_segments
from pickwise.operators.sizing import broadcast_if_small
from pickwise.plans.batch import RecommendationRun
from pickwise.plans.inputs import RecInputs
from pickwise.plans.store import CellStore
from pickwise.session import work_table
from pickwise.sources.cells import current_column, scan_cell_column

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def packed_cells(packed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``user_key, packed`` rows as result cells stamped with the run time."""
    return packed.select(
        F.col("user_key").alias("row_key"),
        F.lit(REC_FAMILY).alias("family"),
        F.lit(REC_QUALIFIER).alias("qualifier"),
        F.col("packed").alias("value"),
        utc_instant(run_ts).alias("ts"),
    )


def publish_packed(
    store: CellStore, packed: DataFrame, run_id: int, run_ts: dt.datetime | None = None
) -> None:
    """Upsert the packed strings of one run into ``store``."""
    if run_id <= 0:
        raise ValueError("run ids start at 1; run 0 holds the cells the store started from")
    store.write_run(run_id, packed_cells(packed, run_ts or _now()))


def publish_run(
    inputs: RecInputs,
    store_path: str,
    run_id: int,
    k: int = 3,
    table: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run the batch job and publish its output; returns the merged table.

    The store starts from ``inputs.store_cells`` when it does not exist yet.
    The caller supplies an increasing ``run_id``; repeating a run id (for
    example after a failure) rewrites the same partition, so the stored
    table comes out the same.  When ``table`` is given, that catalog name
    shows the current cells.
    """
    store = CellStore(inputs.spark, store_path)
    store.ensure(seed=inputs.store_cells)
    if table:
        store.register(table)
    publish_packed(store, RecommendationRun(inputs, k).packed, run_id, run_ts)
    return store.current().select(*CELL_COLUMNS)


def fill_empty_lists(
    inputs: RecInputs, store_path: str, run_id: int, k: int = 3, liked_from: float = 4.0
) -> DataFrame:
    """Give known users whose stored list is missing or empty what their segment likes best.

    Run it after ``publish_run`` with the same ``run_id``.  The lists are
    upserted with the number of likes as the score; the store keeps them apart
    from the batch job's runs, whose later lists replace them.  Returns
    ``user_key, rank, item_id, item_key, likes``.
    """
    run, store = RecommendationRun(inputs, k), CellStore(inputs.spark, store_path)
    members = with_segments(run.user_lookup, current_column(inputs.user_cells, "profile", "segment"))
    listed = store.current().where(
        (F.col("family") == REC_FAMILY) & (F.col("qualifier") == REC_QUALIFIER) & (F.col("value") != "")
    )
    empty = members.join(listed.select(F.col("row_key").alias("user_key")), "user_key", "left_anti")
    best = work_table(
        best_liked(inputs.require("ratings"), members, run.eligible_keys, k, liked_from), "segment-lists"
    )
    # one segment may hold most users, so they stay in place if the lists are small
    best = broadcast_if_small(best, F.octet_length("segment") + F.octet_length(F.to_json("items")) + 64)
    filled = work_table(lists_for(empty, best), "filled-lists")
    picks = filled.withColumn("score", F.col("likes").cast("double")).withColumn("copies", F.lit(1))
    store.write_run(run_id, packed_cells(pack_recs(picks), _now()), writer="fill")
    return filled.drop("user_id")


def write_set_aside(inputs: RecInputs, path: str, run_id: int) -> None:
    """Write what a run cannot use: lookup values that are no ids, and invalid vectors.

    Each call adds a folder of its own under ``path``: the tables
    ``lookup_cells`` and ``vectors`` are partitioned by ``run_id`` and
    ``written``, the time of the call.
    """
    place = f"run_id={int(run_id)}/written={_now():%Y%m%dT%H%M%S%f}"
    cells = invalid_lookup_cells({"item": inputs.item_cells, "user": inputs.user_cells})
    cells.write.parquet(f"{path}/lookup_cells/{place}")
    RecommendationRun(inputs).invalid_vectors.write.parquet(f"{path}/vectors/{place}")


def utc_instant(when: dt.datetime | str):
    """A timestamp column for ``when``; times without a zone are UTC.

    Spark casts zone-less text in the session time zone, so the zone is
    made explicit here and results do not depend on session settings.
    """
    if isinstance(when, dt.datetime):
        if when.tzinfo is not None:
            when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = when.isoformat(sep=" ")
    else:
        text = str(when).strip()
    rest = text[19:].lstrip("0123456789.")
    has_zone = text.endswith("Z") or rest[:1] in ("+", "-")
    return F.lit(text if has_zone else text + "Z").cast("timestamp")


def changed_user_keys(user_cells: DataFrame, since: dt.datetime | str) -> DataFrame:
    """User keys whose current lookup cell was written at or after ``since``.

    A key's latest version is that recent exactly if any version is, so the
    scan itself drops older cells.
    """
    recent = scan_cell_column(user_cells, "lookup", "lookup_id").where(F.col("ts") >= utc_instant(since))
    return recent.select(F.col("row_key").alias("user_key")).distinct()


def incremental_recommendations(
    inputs: RecInputs, since: dt.datetime | str, k: int = 3
) -> DataFrame:
    """Packed lists of the users whose lookup entry changed since ``since``.

    Only the changed users are scored: their ids restrict the user factors
    before the top-k, so the cost follows the number of changed users, not
    the whole user base.  Columns ``user_key, packed``.
    """
    changed = changed_user_keys(inputs.user_cells, since)
    run = RecommendationRun(inputs, k, user_keys=changed)
    return run.packed


def publish_incremental(
    inputs: RecInputs,
    store_path: str,
    run_id: int,
    since: dt.datetime | str,
    k: int = 3,
    table: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Upsert only the changed users' cells; every other stored cell stays."""
    store = CellStore(inputs.spark, store_path)
    store.ensure(seed=inputs.store_cells)
    if table:
        store.register(table)
    publish_packed(store, incremental_recommendations(inputs, since, k), run_id, run_ts)
    return store.current().select(*CELL_COLUMNS)
