"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (see ``pickwise.plans.inputs.RecInputs.from_folder``) and returns a
DataFrame; nothing is collected.  Jobs that write (the result store, a saved
model, text output) place their output under the session's work folder
(``spark.checkpoint.dir``) unless a location is given.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import (
    approx_topk,
    basics,
    lists,
    lookups,
    model_checks,
    neighbours,
    new_users,
    ratings,
    recs,
    topk,
)
from pickwise.plans.batch import RecommendationRun
from pickwise.plans.inputs import RecInputs
from pickwise.plans.publish import fill_empty_lists as _fill
from pickwise.plans.publish import incremental_recommendations as _incremental
from pickwise.plans.models import ModelStore, retrain
from pickwise.plans.publish import publish_packed, publish_run, utc_instant
from pickwise.plans.store import CellStore
from pickwise.session import fresh_subdir, work_dir
from pickwise.sources.cells import current_cells, current_column
from pickwise.sources.model import load_factor_model, model_rank, save_factor_model
from pickwise.sources.tables import read_table, table_path
from pickwise.streaming.lookup_stream import UserRecommendationStream, published_lists, stream_cells

# Lookup changes at or after this instant count as new for the incremental
# job when no other time is given.
DEFAULT_SINCE = "2026-07-01 00:00:00"
# Ratings from this instant on test a retrained model.
DEFAULT_CUTOFF = "2026-11-01 00:00:00"
# Ratings from before this instant were delivered late.
DEFAULT_WINDOW_START = "2025-01-01 00:00:00"


def _inputs(spark: SparkSession, folder: str) -> RecInputs:
    return RecInputs.from_folder(spark, folder)


def _run(spark: SparkSession, folder: str, k: int = 3) -> RecommendationRun:
    return RecommendationRun(_inputs(spark, folder), k)


# -- lists ------------------------------------------------------------------


def key_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-list lines keyed by item key, every line kept as read."""
    return lists.key_lines(_inputs(spark, folder).allow)


def tokenize_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-list lines split into space-separated tokens with positions."""
    return lists.tokenize_lines(_inputs(spark, folder).require("campaign"))


def filter_lines_containing(spark: SparkSession, folder: str, needle: str = "recalled") -> DataFrame:
    """Deny-list lines holding ``needle`` literally."""
    return lists.filter_lines_containing(_inputs(spark, folder).deny, needle)


def subtract_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Allow entries whose whole line is not on the deny list."""
    i = _inputs(spark, folder)
    return lists.subtract_lists(i.allow, i.deny)


def list_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow and deny lines sharing an item key, as line pairs."""
    i = _inputs(spark, folder)
    return lists.join_lists(i.allow, i.deny, "allow_line", "deny_line")


def list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Allow and campaign lines sharing an item key, as line pairs."""
    i = _inputs(spark, folder)
    return lists.join_lists(i.allow, i.require("campaign"), "allow_line", "campaign_line")


def list_conflict_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Item keys on both the allow and the deny list, with their line counts."""
    i = _inputs(spark, folder)
    allow = lists.key_lines(i.allow).groupBy("item_key").agg(F.count(F.lit(1)).alias("allow_lines"))
    deny = lists.key_lines(i.deny).groupBy("item_key").agg(F.count(F.lit(1)).alias("deny_lines"))
    return allow.join(deny, on="item_key", how="inner")


def list_conflicts_empty(spark: SparkSession, folder: str) -> DataFrame:
    """One row: whether no allow line shares an item key with a deny line."""
    return lists.is_empty(list_conflicts(spark, folder))


def lists_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the allow and deny lists share no item key."""
    i = _inputs(spark, folder)
    return lists.shared_key_summary(i.allow, i.deny)


def duplicate_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once in the allow, deny or campaign list."""
    i = _inputs(spark, folder)
    return lists.duplicate_lines(
        {"allow": i.allow, "deny": i.deny, "campaign": i.require("campaign")}
    )


def first_list_lines(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first ``n`` campaign lines in code-point order."""
    return lists.first_lines(_inputs(spark, folder).require("campaign"), n)


def deny_effect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Allow rows counted by what the deny list does to them."""
    i = _inputs(spark, folder)
    return lists.deny_effect_summary(i.allow, i.deny)


def list_entry_history(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every allow-list key on all three lists, and what became of each."""
    i = _inputs(spark, folder)
    return lists.list_entry_history(i.allow, i.deny, i.require("campaign"))


# -- lookups ------------------------------------------------------------------


def decode_item_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """External item key to model item id."""
    return _run(spark, folder).item_lookup


def decode_user_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """External user key to model user id."""
    return _run(spark, folder).user_lookup


def invalid_lookup_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup cells whose current value is not a model id."""
    i = _inputs(spark, folder)
    return lookups.invalid_lookup_cells({"item": i.item_cells, "user": i.user_cells})


def current_lookup_cells(
    spark: SparkSession, folder: str, family: str = "meta", qualifier: str = "name"
) -> DataFrame:
    """Current value of one column of the item lookup table, undecoded."""
    return current_column(_inputs(spark, folder).item_cells, family, qualifier)


def eligible_items(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving allow entries with their model item ids."""
    return _run(spark, folder).eligible


def items_by_model_id(spark: SparkSession, folder: str) -> DataFrame:
    """Model item id to the keys of eligible entries, repeats kept."""
    return lookups.items_by_model_id(_run(spark, folder).eligible)


def shared_lookup_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Model ids reached from two or more external keys."""
    run = _run(spark, folder)
    return lookups.shared_lookup_ids(
        {
            "item": (run.item_lookup, "item_key", "item_id"),
            "user": (run.user_lookup, "user_key", "user_id"),
        }
    )


def unknown_list_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-list keys the item lookup cannot resolve, with the reason."""
    i = _inputs(spark, folder)
    return lookups.unknown_list_keys(i.allow, i.item_cells)


def lookup_model_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Looked-up ids without usable vectors, and vectors without keys."""
    run = _run(spark, folder)
    m = run.inputs.model
    return lookups.lookup_model_gaps(
        {
            "item": (run.item_lookup, "item_id", m.items),
            "user": (run.user_lookup, "user_id", m.users),
        },
        m.rank,
    )


# -- model ----------------------------------------------------------------------


def validate_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Factor rows that cannot be scored, with the reason."""
    return _run(spark, folder).invalid_vectors


def tied_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Items sharing an identical valid vector."""
    m = _inputs(spark, folder).model
    return model_checks.tied_item_vectors(m.items, m.rank)


def square_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every user factor id with its 64-bit square."""
    users = read_table(spark, folder, "user_factors")
    return basics.square_values(users, "id", "id_squared")


def recommend_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Exact top-``k`` items per user over the whole catalogue."""
    return _run(spark, folder, k).top_k


def approximate_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-``k`` items per user, skipping unpromising item clusters."""
    m = _inputs(spark, folder).model
    return approx_topk.approximate_top_k(m.users, m.items, m.rank, k)


def similar_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every item, the ``k`` other items that point most nearly the same way."""
    run = _run(spark, folder)
    return neighbours.similar_items(run.valid_items, run.rank, k)


def last_rec(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's lowest-ranked top-3 pick."""
    run = _run(spark, folder)
    return topk.last_rec(run.top_k, run.valid_users)


def recs_keyed_by_last_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's top-3 list keyed by its last item id as text."""
    run = _run(spark, folder)
    return topk.recs_keyed_by_last_item(run.top_k, run.valid_users)


def last_rec_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose last top-3 pick is listed in the allow list by its model id."""
    run = _run(spark, folder)
    last = topk.last_rec(run.top_k, run.valid_users).where(F.col("item_id").isNotNull())
    keyed = lists.key_lines(run.inputs.allow)
    return last.select(
        F.col("item_id").cast("string").alias("item_key"), "user_id", "score"
    ).join(keyed, on="item_key", how="inner").select("item_key", "user_id", "line", "score")


def eligible_last_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last top-3 pick when that item is eligible, with its key."""
    run = _run(spark, folder)
    last = topk.last_rec(run.top_k, run.valid_users).where(F.col("item_id").isNotNull())
    joined = last.join(run.eligible_keys, on="item_id", how="inner")
    return recs.repeat_rows(joined).select("user_id", "item_id", "item_key", "score")


def eligible_first_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top-``k`` among eligible items only, so lists have no gaps."""
    run = _run(spark, folder, k)
    keys = run.eligible.groupBy("item_id").agg(F.min("item_key").alias("item_key"))
    items = run.valid_items.join(
        keys.select(F.col("item_id").alias("id")), on="id", how="left_semi"
    )
    cands = topk.block_candidates(run.valid_users, items, run.rank, k)
    return topk.keep_top_k(cands, k).join(keys, on="item_id", how="inner").select(
        "user_id", "rank", "item_id", "item_key", "score"
    )


# -- the batch job ------------------------------------------------------------------


def restrict_to_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Top-3 picks whose items are eligible, named by item key."""
    return _run(spark, folder).restricted


def resolve_users(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible picks named by external user key."""
    return _run(spark, folder).resolved


def group_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved picks gathered into one ordered list per user key."""
    return _run(spark, folder).grouped


def batch_recommendations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The job's output: one packed ``item;score;`` string per user key."""
    return _run(spark, folder, k).packed


def rec_entry_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolved pick as its own ``item;score`` result cell."""
    return recs.rec_entry_cells(_run(spark, folder).resolved)


def scored_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of resolved pick rows about to be packed."""
    return _run(spark, folder).scored_row_count()


def users_without_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Known, scorable users left without a published list."""
    return _run(spark, folder).users_without_recs()


def recommended_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure of each item key across published lists."""
    return recs.recommended_item_counts(_run(spark, folder).resolved_folded)


def campaign_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose list holds an item promoted on the campaign list."""
    run = _run(spark, folder)
    return recs.campaign_targets(run.resolved_folded, run.inputs.require("campaign"))


def campaign_audience(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """For every promoted item, the ``n`` known users who score highest for it."""
    run = _run(spark, folder)
    return neighbours.campaign_audience(
        run.inputs.require("campaign"),
        run.item_lookup,
        run.user_lookup,
        run.valid_users,
        run.valid_items,
        run.rank,
        n,
    )


def pick_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each top-3 pick was published and, if not, what dropped it."""
    run = _run(spark, folder)
    return recs.pick_outcomes(run.top_k, run.inputs.allow, run.inputs.deny, run.item_lookup, run.user_lookup)


def segment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per user segment: known users, users with a vector, users published."""
    run = _run(spark, folder)
    segments = current_column(run.inputs.user_cells, "profile", "segment").select("row_key", "value")
    return recs.segment_coverage(run.user_lookup, segments, run.valid_users, run.packed)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health summary of a run."""
    return _run(spark, folder).run_summary()


# -- the result store ----------------------------------------------------------------


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return current_cells(_inputs(spark, folder).require("store_cells"))


def current_store_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored result table as it stands, one row per cell."""
    return _stored(spark, folder)


def _stored_products(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _stored(spark, folder)
        .where(
            (F.col("family") == recs.REC_FAMILY) & (F.col("qualifier") == recs.REC_QUALIFIER)
        )
        .select("row_key", "value")
    )


def parse_stored_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recommendation strings unpacked to one row per listed item."""
    entries, _rejects = recs.parse_stored_recs(_stored_products(spark, folder))
    return entries


def rejected_stored_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recommendation strings that cannot be unpacked."""
    _entries, rejects = recs.parse_stored_recs(_stored_products(spark, folder))
    return rejects


def stored_recs_with_denied_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entries naming an item key from the deny list."""
    entries, _rejects = recs.parse_stored_recs(_stored_products(spark, folder))
    return recs.stored_recs_with_denied_items(entries, _inputs(spark, folder).deny)


def rec_changes_vs_store(spark: SparkSession, folder: str) -> DataFrame:
    """This run's lists compared with the stored ones, per user key."""
    return recs.rec_changes(_run(spark, folder).packed, _stored_products(spark, folder))


def publish_recommendations(
    spark: SparkSession, folder: str, store_path: str | None = None, run_id: int = 1
) -> DataFrame:
    """Merge this run's lists into the stored cells and return the table."""
    path = store_path or fresh_subdir(spark, "result-store")
    return publish_run(_inputs(spark, folder), path, run_id)


def fill_empty_lists(spark: SparkSession, folder: str, store_path: str | None = None, run_id: int = 1) -> DataFrame:
    """Lists of what their segment likes best, for known users whom a run leaves without one.

    The run is published first; the lists are then added to the result store.
    """
    path, inputs = store_path or fresh_subdir(spark, "result-store"), _inputs(spark, folder)
    publish_run(inputs, path, run_id)
    return _fill(inputs, path, run_id)


def incremental_recommendations(
    spark: SparkSession, folder: str, since: str | dt.datetime = DEFAULT_SINCE
) -> DataFrame:
    """Lists of users whose lookup entry changed at or after ``since``."""
    return _incremental(_inputs(spark, folder), since)


def stream_user_recommendations(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Lists published by the streaming job after it consumed the lookup cells.

    The user lookup table is read as a file stream and processed to the end
    (``availableNow``); the returned DataFrame reads the published lists.
    """
    inputs = _inputs(spark, folder)
    base = store_path or fresh_subdir(spark, "stream")
    stream = stream_cells(spark, table_path(folder, "user_lookup_cells"))
    job = UserRecommendationStream(inputs)
    try:
        job.start(
            stream, os.path.join(base, "store"), os.path.join(base, "checkpoint"), available_now=True
        ).awaitTermination()
    finally:
        job.release()
    return published_lists(os.path.join(base, "store"), inputs)


def daily_store_cycle(
    spark: SparkSession, folder: str, cut: str | dt.datetime = DEFAULT_SINCE, store_path: str | None = None
) -> DataFrame:
    """Stored lists after a nightly run over the user cells before ``cut`` and a stream of those since.

    Both write to the store at ``store_path`` with its checkpoint beside it, so the
    cycle can be repeated or resumed after a stop.
    """
    inputs, base = _inputs(spark, folder), store_path or fresh_subdir(spark, "daily")
    store, since = os.path.join(base, "store"), F.col("ts") >= utc_instant(cut)
    publish_run(inputs.with_user_cells(inputs.user_cells.where(~since)), store, run_id=1)
    cells = stream_cells(spark, table_path(folder, "user_lookup_cells")).where(since)
    job = UserRecommendationStream(inputs)
    try:
        job.start(cells, store, os.path.join(base, "checkpoint"), available_now=True).awaitTermination()
    finally:
        job.release()
    lists = published_lists(store, inputs).toDF("row_key", "value")
    entries, _rejects = recs.parse_stored_recs(lists)
    return entries


def maintain_result_store(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge the stored runs without the cells of departed users; returns the cells that stay.

    A user has departed if no cell of the user lookup table has their key.  An
    empty lookup table is taken for a failed export, and nobody has departed.
    """
    inputs = _inputs(spark, folder)
    store = CellStore(spark, store_path or fresh_subdir(spark, "result-store"))
    store.ensure(seed=inputs.require("store_cells"))
    known = inputs.user_cells.select("row_key").distinct()
    gone = None
    if not known.isEmpty():
        gone = store.current(include_deleted=True).select("row_key").distinct().join(known, "row_key", "left_anti")
    store.merge_runs(gone)
    return store.current()


# -- ratings ---------------------------------------------------------------------


def item_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every model item with its rating count, 0 when unrated."""
    i = _inputs(spark, folder)
    return ratings.item_rating_counts(i.model.items, i.require("ratings"))


def write_item_rating_counts(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write ``item_id n_ratings`` text lines into ``out_path``."""
    basics.write_key_value_lines(item_rating_counts(spark, folder), "item_id", "n_ratings", out_path)


def rejected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows set aside before training: null or outside 0.5 to 5.0."""
    return ratings.rejected_ratings(_inputs(spark, folder).require("ratings"))


def score_rated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Model score of every distinct rated pair with valid vectors."""
    run = _run(spark, folder)
    return ratings.score_rated_pairs(
        run.inputs.require("ratings"), run.valid_users, run.valid_items, run.rank
    )


def evaluate_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of the model on the recorded ratings."""
    run = _run(spark, folder)
    return ratings.evaluate_model(
        run.inputs.require("ratings"), run.valid_users, run.valid_items, run.rank
    )


def evaluate_top_k(spark: SparkSession, folder: str, k: int = 3, liked_from: float = 4.0) -> DataFrame:
    """How often top-``k`` lists hold liked items, beside one list of popular items for all."""
    run = _run(spark, folder)
    return ratings.evaluate_top_k(
        run.inputs.require("ratings"), run.valid_users, run.valid_items, run.rank, k, liked_from
    )


def late_rating_share(
    spark: SparkSession, folder: str, window_start: str | dt.datetime = DEFAULT_WINDOW_START
) -> DataFrame:
    """Per item, the share of its ratings from before the training window."""
    return ratings.late_rating_share(_inputs(spark, folder).require("ratings"), utc_instant(window_start))


def recommend_new_users(
    spark: SparkSession, folder: str, penalty: float = 0.1, store_path: str | None = None, run_id: int = 1
) -> DataFrame:
    """Picks for users without a model vector, from vectors fitted to their ratings.

    Their lists are also published to the result store.
    """
    inputs = _inputs(spark, folder)
    run = RecommendationRun(inputs)
    fitted = new_users.fit_new_users(inputs.require("ratings"), run.valid_users, run.valid_items, run.rank, penalty)
    path = fresh_subdir(spark, "new-users")
    fitted.write.parquet(path)
    run.__dict__["valid_users"] = spark.read.parquet(path)
    store = CellStore(spark, store_path or fresh_subdir(spark, "result-store"))
    store.ensure(seed=inputs.store_cells)
    publish_packed(store, run.packed, run_id)
    return run.resolved


def promote_retrained_model(
    spark: SparkSession, folder: str, cutoff: str | dt.datetime = DEFAULT_CUTOFF, models_path: str | None = None
) -> DataFrame:
    """Retrain on ratings before ``cutoff`` and use the new model if it predicts later ones better.

    The models lie at ``models_path``; a new store starts with the folder's model.
    """
    inputs = _inputs(spark, folder)
    work_dir(spark)  # where ALS cuts its lineage
    store = ModelStore(spark, models_path or fresh_subdir(spark, "models"))
    if not store.exists():
        store.use(store.save(inputs.model.rank, inputs.model.users, inputs.model.items))
    return retrain(store, inputs.require("ratings"), utc_instant(cutoff))


def train_factor_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a model on the ratings, save it, and return its factors.

    The rank comes from the current model header.  The model is written in
    the saved-model layout; the returned table (``side, id, features``) is
    read back from it.
    """
    rank = model_rank(read_table(spark, folder, "model_metadata"))
    # ALS cuts its lineage by checkpointing into the shared work folder
    work_dir(spark)
    users, items = ratings.train_factors(read_table(spark, folder, "ratings"), rank)
    path = model_path or fresh_subdir(spark, "model")
    save_factor_model(spark, path, rank, users, items)
    saved = load_factor_model(spark, path)
    return ratings.factor_table(saved.users, saved.items)
