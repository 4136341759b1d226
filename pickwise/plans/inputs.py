"""The inputs of a recommendation run.

A run reads two item lists, two lookup cell tables and a factor model, and
optionally a campaign list, the stored result cells and the rating events.
``RecInputs.from_folder`` loads them from a folder holding one Parquet table
per input; the other constructors accept any DataFrames, so the lists can
equally come from text files and the model from a saved model folder.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pickwise.sources.cells import text_cells
from pickwise.sources.model import FactorModel, load_factor_model, model_from_tables
from pickwise.sources.tables import read_table
from pickwise.sources.text_lines import scan_text_lines


@dataclass
class RecInputs:
    """DataFrames a run works on."""

    spark: SparkSession
    allow: DataFrame
    deny: DataFrame
    item_cells: DataFrame
    user_cells: DataFrame
    _model_parts: tuple[DataFrame, DataFrame, DataFrame] | None = None
    _model_path: str | None = None
    campaign: DataFrame | None = None
    store_cells: DataFrame | None = None
    ratings: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RecInputs:
        """Inputs stored as Parquet tables named after their role.

        Expected tables: ``allow_list``, ``deny_list`` (``line``),
        ``item_lookup_cells``, ``user_lookup_cells`` (cells),
        ``model_metadata``, ``user_factors`` and ``item_factors``; optional:
        ``campaign_list``, ``rec_store_cells`` and ``ratings``.  A table is
        opened when it is first used.
        """

        return _FolderInputs(spark, folder)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        allow_path: str,
        deny_path: str,
        item_cells: DataFrame,
        user_cells: DataFrame,
        model_path: str,
    ) -> RecInputs:
        """Lists from plain text files and the model from a saved model folder.

        The cell tables may hold text or bytes.
        """
        return cls(
            spark=spark,
            allow=scan_text_lines(spark, allow_path),
            deny=scan_text_lines(spark, deny_path),
            item_cells=text_cells(item_cells),
            user_cells=text_cells(user_cells),
            _model_path=model_path,
        )

    @cached_property
    def model(self) -> FactorModel:
        """The factor model; reading it checks the header (one row, rank > 0)."""
        if self._model_path is not None:
            return load_factor_model(self.spark, self._model_path)
        if self._model_parts is None:
            raise ValueError("no model given")
        return model_from_tables(*self._model_parts)

    def with_user_cells(self, cells: DataFrame) -> RecInputs:
        """The same inputs with other user lookup cells, as text or bytes."""
        other = copy.copy(self)
        other.user_cells = text_cells(cells)
        return other

    def require(self, name: str) -> DataFrame:
        """An optional input, or a clear error when it was not supplied."""
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"this query needs the {name} input")
        return df


class _FolderInputs(RecInputs):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._folder, name)

    def _optional(self, name: str) -> DataFrame | None:
        try:
            return self._table(name)
        except AnalysisException:
            return None

    allow = cached_property(lambda self: self._table("allow_list"))
    deny = cached_property(lambda self: self._table("deny_list"))
    item_cells = cached_property(lambda self: text_cells(self._table("item_lookup_cells")))
    user_cells = cached_property(lambda self: text_cells(self._table("user_lookup_cells")))
    campaign = cached_property(lambda self: self._optional("campaign_list"))
    store_cells = cached_property(lambda self: self._optional("rec_store_cells"))
    ratings = cached_property(lambda self: self._optional("ratings"))
    _model_parts = cached_property(
        lambda self: tuple(map(self._table, ("model_metadata", "user_factors", "item_factors")))
    )
