"""Operators from ranked picks to published recommendation strings.

Order matters and is part of the result: the top-k is taken over the whole
catalogue first and filtered afterwards, so a user can end with fewer than
``k`` items or none; nothing is back-filled.  Repeated allow lines and key
aliases repeat an item in the output.

To keep shuffles small, eligible entries travel folded as ``(item_id,
item_key, copies)`` and the repeats are restored only where a result lists
them (exploded rows, the packed string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.text import java_double_text
from pickwise.operators.lists import key_lines
from pickwise.operators.sizing import broadcast_if_small

REC_FAMILY = "recommendation"
REC_QUALIFIER = "product"
REC_STRUCT = "struct<rank:int,item_key:string,score:double>"


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Restore the repeats of folded rows: ``copies`` rows per input row."""
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop(
        "_rep", copies
    )


def restrict_to_eligible_folded(top_k: DataFrame, eligible_keys: DataFrame) -> DataFrame:
    """Picks whose items are eligible, named by item key, still folded.

    ``top_k`` is ``user_id, rank, item_id, score``; ``eligible_keys`` is
    ``item_id, item_key, copies``.  Returns ``user_id, rank, item_key,
    score, copies``.  The eligible side is bounded by the catalogue, so AQE
    broadcasts it when it is small; otherwise its skew handling splits the
    partitions of very popular items.
    """
    return top_k.join(eligible_keys, on="item_id", how="inner").select(
        "user_id", "rank", "item_key", "score", "copies"
    )


def restrict_to_eligible(top_k: DataFrame, eligible_keys: DataFrame) -> DataFrame:
    """One row per (pick, eligible row of its id): ``user_id, rank, item_key, score``."""
    return repeat_rows(restrict_to_eligible_folded(top_k, eligible_keys)).select(
        "user_id", "rank", "item_key", "score"
    )


def resolve_users_folded(restricted: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """Eligible picks with external user keys: ``user_id, user_key, rank,
    item_key, score, copies``.

    Inner join on ``user_id``: a user id with two keys appears under both,
    ids without a key vanish.
    """
    return restricted.join(user_lookup, on="user_id", how="inner").select(
        "user_id", "user_key", "rank", "item_key", "score", "copies"
    )


def resolve_users(resolved_folded: DataFrame) -> DataFrame:
    """One row per (pick row, user key): ``user_key, rank, item_key, score``."""
    return repeat_rows(resolved_folded).select("user_key", "rank", "item_key", "score")


def _gather(resolved_folded: DataFrame) -> DataFrame:
    """Sorted folded entries per user key.

    Grouping by ``(user_id, user_key)`` names the same groups as grouping by
    ``user_key`` (a key resolves to one id), and it lets Spark reuse the
    hash partitioning on ``user_id`` left by the user join, so no new
    shuffle is needed.  Each group holds at most ``k`` distinct entries.
    """
    return resolved_folded.groupBy("user_id", "user_key").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_key", "score", "copies"))).alias(
            "_entries"
        )
    )


def group_recs(resolved_folded: DataFrame) -> DataFrame:
    """``user_key, recs``: every resolved row of the user ordered by rank,
    item key and score, repeats kept."""
    entries = _gather(resolved_folded)
    recs = F.flatten(
        F.transform(
            "_entries",
            lambda e: F.array_repeat(
                F.struct(
                    e["rank"].alias("rank"), e["item_key"].alias("item_key"), e["score"].alias("score")
                ),
                e["copies"].cast("int"),
            ),
        )
    )
    return entries.select("user_key", recs.cast(f"array<{REC_STRUCT}>").alias("recs"))


def pack_entry(item_key: Column, score: Column) -> Column:
    """One packed entry, ``ITEM_KEY;SCORE;``."""
    return F.concat(item_key, F.lit(";"), java_double_text(score), F.lit(";"))


def pack_recs(resolved_folded: DataFrame) -> DataFrame:
    """One packed string per user key: ``user_key, packed``.

    Entries are ``item;score;`` in rank, item key, score order, each repeated
    as often as its eligible rows, and the trailing ``;`` is kept.  Nothing
    is escaped.
    """
    entries = _gather(resolved_folded)
    packed = F.array_join(
        F.transform(
            "_entries",
            lambda e: F.repeat(pack_entry(e["item_key"], e["score"]), e["copies"].cast("int")),
        ),
        "",
    )
    return entries.select("user_key", packed.alias("packed"))


def rec_entry_cells(resolved: DataFrame) -> DataFrame:
    """Every resolved pick as its own result cell holding ``item;score``.

    ``row_key, family, qualifier, value`` with no trailing separator.  The
    rows of one user share a cell address, so writing them would keep only
    one; they are returned for inspection, not written.
    """
    return resolved.select(
        F.col("user_key").alias("row_key"),
        F.lit(REC_FAMILY).alias("family"),
        F.lit(REC_QUALIFIER).alias("qualifier"),
        F.concat(F.col("item_key"), F.lit(";"), java_double_text("score")).alias("value"),
    )


def _pieces(value: Column) -> Column:
    parts = F.split(value, ";", -1)
    return F.when(
        F.try_element_at(parts, F.lit(-1)) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def unpack(value: Column) -> Column:
    """A packed string as ``array<struct<pos, item_key, score_text, score>>``.

    Pieces pair up as (item key, score text) after the final empty piece is
    dropped.  Returns null for a null value.
    """
    pieces = _pieces(value)
    n_pairs = (F.size(pieces) / 2).cast("int")
    return F.when(value.isNull(), F.lit(None)).when(
        n_pairs < 1, F.array().cast("array<struct<pos:int,item_key:string,score_text:string,score:double>>")
    ).otherwise(
        F.transform(
            F.sequence(F.lit(1), n_pairs),
            lambda i: F.struct(
                i.alias("pos"),
                F.element_at(pieces, i * 2 - 1).alias("item_key"),
                F.element_at(pieces, i * 2).alias("score_text"),
                F.element_at(pieces, i * 2).try_cast("double").alias("score"),
            ),
        )
    )


def unpack_status(value: Column) -> Column:
    """``empty``, ``ok`` or ``malformed`` for a packed string (null for null)."""
    pieces = _pieces(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == "", F.lit("empty"))
        .when(F.size(pieces) % 2 != 0, F.lit("malformed"))
        .when(
            F.exists(
                F.sequence(F.lit(1), (F.size(pieces) / 2).cast("int")),
                lambda i: F.element_at(pieces, i * 2).try_cast("double").isNull(),
            ),
            F.lit("malformed"),
        )
        .otherwise(F.lit("ok"))
    )


def parse_stored_recs(current_product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpack stored recommendation strings.

    ``current_product`` holds ``row_key, value`` of the current
    ``recommendation:product`` cells.  Returns ``(entries, rejects)``:
    entries are ``row_key, pos, item_key, score``, one per stored pair;
    rejects are ``row_key, value`` for values with an odd piece count or a
    score that is not a number.  Empty and null values give no rows.
    """
    tagged = current_product.select("row_key", "value", unpack_status(F.col("value")).alias("_st"))
    entries = (
        tagged.where(F.col("_st") == "ok")
        .select("row_key", F.explode(unpack(F.col("value"))).alias("_e"))
        .select(
            "row_key",
            F.col("_e.pos").cast("int").alias("pos"),
            F.col("_e.item_key").alias("item_key"),
            F.col("_e.score").alias("score"),
        )
    )
    rejects = tagged.where(F.col("_st") == "malformed").select("row_key", "value")
    return entries, rejects


def _same_list(a: Column, b: Column, rel_tol: float) -> Column:
    """Two packed strings list the same keys in order with close scores."""
    ua, ub = unpack(a), unpack(b)
    # equal strings are the same list even if a key holds the separator
    return F.coalesce(a == b, F.lit(False)) | (
        (unpack_status(a) == unpack_status(b))
        & (F.size(ua) == F.size(ub))
        & F.coalesce(
            F.forall(
                F.arrays_zip(ua.alias("x"), ub.alias("y")),
                lambda z: (z["x"]["item_key"] == z["y"]["item_key"])
                & (
                    F.abs(z["x"]["score"] - z["y"]["score"])
                    <= F.lit(rel_tol) * F.greatest(F.abs(z["x"]["score"]), F.abs(z["y"]["score"]))
                ),
            ),
            F.lit(False),
        )
    )


def rec_changes(new: DataFrame, old: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare this run's packed lists with the stored ones, per user key.

    ``new`` is ``user_key, packed``; ``old`` is ``row_key, value`` of current
    stored product cells.  Status ``new`` (no stored cell), ``unchanged``
    (same keys in order, scores within ``rel_tol`` relative), ``changed``,
    or ``stale`` (stored, not in this run; the stored list stays).
    """
    o = old.select(F.col("row_key").alias("user_key"), F.col("value").alias("old_value"),
                   F.lit(True).alias("_has_old"))
    n = new.select("user_key", F.col("packed").alias("new_value"), F.lit(True).alias("_has_new"))
    joined = o.join(n, on="user_key", how="full_outer")
    status = (
        F.when(F.col("_has_old").isNull(), F.lit("new"))
        .when(F.col("_has_new").isNull(), F.lit("stale"))
        .when(_same_list(F.col("old_value"), F.col("new_value"), rel_tol), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("user_key", status.alias("status"), "old_value", "new_value")


def campaign_targets(resolved_folded: DataFrame, campaign: DataFrame) -> DataFrame:
    """Users whose published list holds an item promoted on a campaign list.

    ``user_key, item_key, best_rank, campaigns``: one row per distinct
    (user, item) whose item key equals a campaign-line key exactly;
    ``campaigns`` counts the campaign rows of that key, repeats included.
    """
    camp = key_lines(campaign).groupBy("item_key").agg(F.count(F.lit(1)).alias("campaigns"))
    best = resolved_folded.groupBy("user_key", "item_key").agg(
        F.min("rank").cast("int").alias("best_rank")
    )
    return best.join(camp, on="item_key", how="inner").select(
        "user_key", "item_key", "best_rank", "campaigns"
    )


def recommended_item_counts(resolved_folded: DataFrame) -> DataFrame:
    """Exposure per item key: ``item_key, users, entries, best_rank``.

    ``users`` counts distinct user keys, ``entries`` every resolved row with
    repeats.  Spark plans the distinct count as a two-level aggregate, so a
    hugely popular item is combined map-side rather than in one reducer.
    """
    return resolved_folded.groupBy("item_key").agg(
        F.countDistinct("user_key").alias("users"),
        F.sum("copies").cast("bigint").alias("entries"),
        F.min("rank").cast("int").alias("best_rank"),
    )


def stored_recs_with_denied_items(stored_entries: DataFrame, deny: DataFrame) -> DataFrame:
    """Stored entries whose item key is named on the deny list.

    ``row_key, pos, item_key``; deny keys are exact text and de-duplicated
    before the semi join.
    """
    deny_keys = key_lines(deny).select("item_key").distinct()
    return stored_entries.join(deny_keys, on="item_key", how="left_semi").select(
        "row_key", "pos", "item_key"
    )


def users_without_recs(
    user_lookup: DataFrame, valid_user_ids: DataFrame, published: DataFrame, top_k: DataFrame
) -> DataFrame:
    """Known users with a valid vector who receive no published list.

    ``user_key, user_id, top_items`` where ``top_items`` lists the item ids
    of the user's top-k in rank order (none survived filtering).
    """
    known = user_lookup.join(
        valid_user_ids.select(F.col("id").alias("user_id")), on="user_id", how="left_semi"
    )
    silent = known.join(published.select("user_key"), on="user_key", how="left_anti")
    # gather top-k lists only for the users being reported
    tops = (
        top_k.join(silent.select("user_id"), on="user_id", how="left_semi")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("_t"))
    )
    return silent.join(tops, on="user_id", how="left").select(
        "user_key",
        "user_id",
        F.coalesce(F.col("_t.item_id"), F.array().cast("array<bigint>")).alias("top_items"),
    )


def segment_coverage(
    user_lookup: DataFrame, segments: DataFrame, valid_user_ids: DataFrame, published: DataFrame
) -> DataFrame:
    """Publication coverage per user segment.

    ``user_lookup`` is ``user_key, user_id``; ``segments`` is ``row_key,
    value`` of the current segment cells (keys without one fall in a null
    segment).  One row per segment: ``users`` (known keys), ``scorable``
    (their id has a valid vector) and ``published`` (they received a list).
    Each input is reduced to one row per key before the joins.
    """
    seg = segments.select(F.col("row_key").alias("user_key"), F.col("value").alias("segment"))
    scorable = valid_user_ids.select(F.col("id").alias("user_id"), F.lit(True).alias("_scorable"))
    pub = published.select("user_key", F.lit(True).alias("_published"))
    rows = (
        user_lookup.join(seg, on="user_key", how="left")
        .join(scorable, on="user_id", how="left")
        .join(pub, on="user_key", how="left")
    )
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_scorable").alias("scorable"),
        F.count("_published").alias("published"),
    )


def pick_outcomes(
    top_k: DataFrame, allow: DataFrame, deny: DataFrame, item_lookup: DataFrame, user_lookup: DataFrame
) -> DataFrame:
    """Whether each pick was published and, if not, what dropped it.

    ``outcome`` is the first that applies: ``unknown_item`` (no key),
    ``not_listed`` (no allow line), ``denied`` (no allow line is left),
    ``unknown_user`` (no key), else ``published``.  An item with several keys
    or lines passes as soon as one of them does.  Columns ``user_id, rank,
    item_id, outcome``.
    """
    denied = deny.select("line").distinct().withColumn("denied", F.lit(True))
    lines = key_lines(allow).distinct().join(denied, "line", "left")
    keys = lines.groupBy("item_key").agg(F.bool_or(F.col("denied").isNull()).alias("open"))
    items = item_lookup.join(keys, "item_key", "left").groupBy("item_id").agg(
        F.bool_or(F.col("open").isNotNull()).alias("listed"), F.bool_or("open").alias("open")
    )
    # one row an item, so a popular item's picks need no shuffle while this is small
    items = broadcast_if_small(items, F.lit(24))
    users = user_lookup.select("user_id").distinct().withColumn("known", F.lit(True))
    outcome = (
        F.when(F.col("listed").isNull(), "unknown_item")
        .when(~F.col("listed"), "not_listed")
        .when(~F.col("open"), "denied")
        .when(F.col("known").isNull(), "unknown_user")
        .otherwise("published")
    )
    joined = top_k.join(items, "item_id", "left").join(users, "user_id", "left")
    return joined.select("user_id", "rank", "item_id", outcome.alias("outcome"))
