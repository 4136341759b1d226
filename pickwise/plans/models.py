"""The factor models of a job over time, and which of them is in use.

Every model is saved to a folder of its own, and a log entry names the one in use.
Scoring jobs read it until the next entry, so a job that stops while it trains or
saves a model leaves them with the old one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.operators.ratings import compare_models, train_factors, usable_ratings
from pickwise.operators.topk import valid_factors
from pickwise.plans.entries import EntryLog
from pickwise.sources.model import FactorModel, load_factor_model, save_factor_model


class ModelStore(EntryLog):
    """Saved models at ``path`` with the one in use."""

    def current_path(self) -> str | None:
        """The folder of the model in use, or null if there is none."""
        rows = self._latest()[1]
        return f"{self.path}/models/{rows[0]['model']}" if rows else None

    def save(self, rank: int, users: DataFrame, items: DataFrame) -> str:
        """Save a model without using it yet; its name."""
        name = f"m{uuid.uuid4().hex}"
        save_factor_model(self.spark, f"{self.path}/models/{name}", rank, users, items)
        return name

    def load(self, name: str) -> FactorModel:
        return load_factor_model(self.spark, f"{self.path}/models/{name}")

    def use(self, name: str) -> None:
        self._enter(lambda rows: [{"model": name}])


def retrain(models: ModelStore, ratings: DataFrame, cutoff: Column) -> DataFrame:
    """Train on ratings before ``cutoff``, and use that model if it predicts the later ones better.

    Ratings without a time are for training.  The later ones count if both models
    know their user and item.  One row: ``n, current_rmse, candidate_rmse,
    promoted``; without any such rating the errors are null and the old model stays.
    """
    current = load_factor_model(models.spark, models.current_path())
    later = F.coalesce(F.col("rated_at") >= cutoff, F.lit(False))
    used, schema = usable_ratings(ratings), "n bigint, current_rmse double, candidate_rmse double, promoted boolean"
    if used.where(~later).isEmpty():
        return models.spark.createDataFrame([(0, None, None, False)], schema)
    name = models.save(current.rank, *train_factors(used.where(~later), current.rank))
    candidate = models.load(name)
    known = [valid_factors(x, current.rank) for x in (current.users, current.items)]
    n, before, after = compare_models(used.where(later), [tuple(known), (candidate.users, candidate.items)], current.rank).first()
    better = n > 0 and after < before
    if better:
        models.use(name)
    return models.spark.createDataFrame([(n, before, after, better)], schema)
