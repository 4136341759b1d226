"""The batch recommendation job as one lazy Spark plan.

::

    allow --+
            +-- anti join (whole line) -- join item lookup --+
    deny ---+                                                 +-- join -- join user lookup -- group -- pack
    user factors x item factors -- blocked top-k ------------+

``RecommendationRun`` builds each stage once as a DataFrame and hands the
same objects to every result that needs them, so one action over several
results shares the scans and Spark can reuse identical exchanges.  Nothing
is collected to the driver except the one-row model header.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators import lookups, model_checks, recs, sizing, topk
from pickwise.plans.inputs import RecInputs


class RecommendationRun:
    """All stages of one run over ``inputs`` with ``k`` picks per user."""

    def __init__(
        self,
        inputs: RecInputs,
        k: int = 3,
        user_keys: DataFrame | None = None,
        user_lookup: DataFrame | None = None,
    ):
        """``user_keys`` (a ``user_key`` column) limits the run to those users;
        ``user_lookup`` (``user_key, user_id``) replaces the decoded user
        lookup.  Either way, the ids of the selected users restrict the user
        factors before scoring, so only those users are scored."""
        if k < 1:
            raise ValueError("k must be at least 1")
        self.inputs = inputs
        self.k = int(k)
        self.user_keys = user_keys
        self._user_lookup = user_lookup

    def share_item_side(self, other: RecommendationRun) -> None:
        """Reuse ``other``'s item-side tables (eligible keys, valid items).

        Runs over the same catalogue, such as the micro-batches of a stream,
        then build those tables once.
        """
        self.__dict__["eligible_keys"] = other.eligible_keys
        self.__dict__["valid_items"] = other.valid_items
        self.__dict__["item_side"] = other.item_side

    @property
    def rank(self) -> int:
        return self.inputs.model.rank

    # -- lists and lookups --------------------------------------------------

    @cached_property
    def item_lookup(self) -> DataFrame:
        return lookups.decode_item_lookup(self.inputs.item_cells)

    @cached_property
    def user_lookup(self) -> DataFrame:
        if self._user_lookup is not None:
            decoded = self._user_lookup.select("user_key", "user_id")
        else:
            decoded = lookups.decode_user_lookup(self.inputs.user_cells)
        if self.user_keys is not None:
            decoded = decoded.join(self.user_keys.select("user_key"), "user_key", "left_semi")
        return decoded

    @cached_property
    def eligible(self) -> DataFrame:
        """``item_key, line, item_id`` of every surviving entry with an id."""
        return lookups.eligible_items(self.inputs.allow, self.inputs.deny, self.item_lookup)

    @cached_property
    def eligible_keys(self) -> DataFrame:
        """``item_id, item_key, copies``, broadcast when measured small.

        Joining the picks to a broadcast table keeps them partitioned by
        user from the top-k window to the final grouping, so the picks are
        never shuffled by item (where one popular item would form a hot
        partition).
        """
        keys = lookups.eligible_item_keys(self.inputs.allow, self.inputs.deny, self.item_lookup)
        # At most one row per allow line, each no larger than the line plus
        # an id and a count: measuring the allow list bounds the table.
        return sizing.broadcast_if_small(
            keys, F.octet_length("line") + F.lit(48), bound=self.inputs.allow
        )

    # -- model --------------------------------------------------------------

    @cached_property
    def valid_users(self) -> DataFrame:
        users = topk.valid_factors(self.inputs.model.users, self.rank)
        if self.user_keys is not None or self._user_lookup is not None:
            ids = self.user_lookup.select(F.col("user_id").alias("id"))
            users = users.join(ids, "id", "left_semi")
        return users

    @cached_property
    def valid_items(self) -> DataFrame:
        return topk.valid_factors(self.inputs.model.items, self.rank)

    @cached_property
    def item_side(self) -> DataFrame:
        """The catalogue packed into blocks and placed for the block product."""
        return topk.item_blocks(self.valid_items, self.rank, 8192)

    @cached_property
    def top_k(self) -> DataFrame:
        """``user_id, rank, item_id, score`` over the whole catalogue."""
        cands = topk.block_candidates(
            self.valid_users, None, self.rank, self.k, item_side=self.item_side
        )
        return topk.keep_top_k(cands, self.k)

    @cached_property
    def invalid_vectors(self) -> DataFrame:
        m = self.inputs.model
        return model_checks.validate_factor_model({"user": m.users, "item": m.items}, self.rank)

    # -- picks to published strings ------------------------------------------

    @cached_property
    def restricted_folded(self) -> DataFrame:
        return recs.restrict_to_eligible_folded(self.top_k, self.eligible_keys)

    @cached_property
    def resolved_folded(self) -> DataFrame:
        return recs.resolve_users_folded(self.restricted_folded, self.user_lookup)

    @cached_property
    def restricted(self) -> DataFrame:
        return recs.restrict_to_eligible(self.top_k, self.eligible_keys)

    @cached_property
    def resolved(self) -> DataFrame:
        return recs.resolve_users(self.resolved_folded)

    @cached_property
    def grouped(self) -> DataFrame:
        return recs.group_recs(self.resolved_folded)

    @cached_property
    def packed(self) -> DataFrame:
        """``user_key, packed``: the run's output, one row per user key."""
        return recs.pack_recs(self.resolved_folded)

    # -- reports --------------------------------------------------------------

    def scored_row_count(self) -> DataFrame:
        return self.resolved_folded.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n")
        )

    def users_without_recs(self) -> DataFrame:
        return recs.users_without_recs(self.user_lookup, self.valid_users, self.packed, self.top_k)

    def run_summary(self) -> DataFrame:
        """One-row health summary of the run for monitoring.

        Each figure is a one-row aggregate attached as a scalar subquery, so
        the figures are computed independently and side by side.
        """
        first = self.valid_users.agg(F.count(F.lit(1)).alias("scored_users"))
        figures = {
            "eligible_entries": self.eligible.agg(F.count(F.lit(1))),
            "published_users": self.packed.agg(F.count(F.lit(1))),
            "entries": self.resolved_folded.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")
            ),
            "distinct_items": self.resolved_folded.agg(F.countDistinct("item_key")),
            "invalid_vectors": self.invalid_vectors.agg(F.count(F.lit(1))),
            "invalid_lookup_cells": lookups.invalid_lookup_cells(
                {"item": self.inputs.item_cells, "user": self.inputs.user_cells}
            ).agg(F.count(F.lit(1))),
        }
        return first.select(
            "scored_users", *[df.scalar().alias(name) for name, df in figures.items()]
        )


def batch_recommendations(inputs: RecInputs, k: int = 3) -> DataFrame:
    """Each known user's top-``k`` picks that survive the lists, packed per user key."""
    return RecommendationRun(inputs, k).packed
