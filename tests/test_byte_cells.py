"""Cell tables whose keys and values are stored as bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import EXPECTED_PACKED, TS, golden_inputs
from pickwise.plans.batch import batch_recommendations
from pickwise.plans.inputs import RecInputs
from pickwise.sources.cells import import_cells
from pickwise.sources.model import save_factor_model

BYTE_CELLS = "row_key binary, family binary, qualifier binary, value binary, ts timestamp"


def test_bytes_become_text(spark):
    # made-up values, one of them not valid UTF-8
    values = [b"007", " é ".encode(), b"", None, b"a\xffb"]
    rows = [(b"k%d" % k, b"f", b"q", value, TS) for k, value in enumerate(values)]
    got = import_cells({"item": spark.createDataFrame(rows + rows[:2], BYTE_CELLS)}).orderBy("row_key").collect()
    assert [x.value for x in got] == ["007", " é ", "", None, "a�b"]
    assert {(x.source, x.family, x.qualifier, x.ts) for x in got} == {("item", "f", "q", TS)}


def test_the_batch_job_reads_lookups_stored_as_bytes(spark, tmp_path):
    case = golden_inputs(spark)
    lists = {"allow": case.allow, "deny": case.deny}
    for name, lines in lists.items():
        lines.coalesce(1).write.text(str(tmp_path / name))
    save_factor_model(spark, str(tmp_path / "model"), case.model.rank, case.model.users, case.model.items)

    def as_bytes(cells):
        return cells.select(*(F.col(c).cast("binary").alias(c) for c in ("row_key", "family", "qualifier", "value")), "ts")

    inputs = RecInputs.from_files(
        spark, str(tmp_path / "allow"), str(tmp_path / "deny"), as_bytes(case.item_cells), as_bytes(case.user_cells),
        str(tmp_path / "model"),
    )
    assert {x.user_key: x.packed for x in batch_recommendations(inputs).collect()} == EXPECTED_PACKED
