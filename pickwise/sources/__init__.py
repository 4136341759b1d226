"""Readers for the job's inputs.

* list files of plain text lines (``text_lines``)
* keyed wide-column tables exported as one cell per row (``cells``)
* a saved matrix-factorisation model (``model``)
* a folder holding every input as a Parquet table (``tables``)
"""

from pickwise.sources.cells import current_cells, scan_cell_column
from pickwise.sources.model import FactorModel, load_factor_model, model_rank, save_factor_model
from pickwise.sources.tables import read_table
from pickwise.sources.text_lines import read_list_table, scan_text_lines

__all__ = [
    "FactorModel",
    "current_cells",
    "load_factor_model",
    "model_rank",
    "read_list_table",
    "read_table",
    "save_factor_model",
    "scan_cell_column",
    "scan_text_lines",
]
