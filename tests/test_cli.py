"""The command-line job over text list files and a saved model folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from golden import EXPECTED_PACKED, golden_inputs, lookup_cells
from pickwise import cli, jobs
from pickwise.plans.inputs import RecInputs
from pickwise.plans.store import CellStore
from pickwise.sources.model import save_factor_model
from pickwise.sources.text_lines import scan_text_lines


def test_text_lists_and_saved_model_give_the_folder_result(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    inputs = RecInputs.from_folder(spark, folder)
    allow_txt, deny_txt = str(tmp_path / "allow.csv"), str(tmp_path / "deny.csv")
    inputs.allow.coalesce(1).write.text(allow_txt)
    inputs.deny.coalesce(1).write.text(deny_txt)
    # a comma-separated looking line stays one line with one key
    assert scan_text_lines(spark, allow_txt).count() == inputs.allow.count()
    model = str(tmp_path / "model")
    save_factor_model(spark, model, inputs.model.rank, inputs.model.users, inputs.model.items)
    store = str(tmp_path / "store")
    args = [
        "--allow", allow_txt, "--deny", deny_txt,
        "--item-cells", os.path.join(folder, "item_lookup_cells.parquet"),
        "--user-cells", os.path.join(folder, "user_lookup_cells.parquet"),
        "--model", model, "--store", store, "--k", "3", "--run-id", "1",
    ]
    cli.main(args)
    published = {
        r.row_key: r.value
        for r in CellStore(spark, store).current().where("family = 'recommendation'").collect()
    }
    want = {r.user_key: r.packed for r in jobs.batch_recommendations(spark, folder).collect()}
    assert published == want
    # the same run again leaves the same table
    cli.main(args)
    again = {r.row_key: r.value for r in CellStore(spark, store).current().collect()}
    assert again == published


def test_incremental_and_streaming_runs_share_the_store(spark, tmp_path):
    def write(name, df, mode="errorifexists"):
        df.coalesce(1).write.mode(mode).parquet(str(tmp_path / "in" / f"{name}.parquet"))

    def published():
        rows = CellStore(spark, store).current().where("family = 'recommendation'").collect()
        return {x.row_key: x.value for x in rows}

    case = golden_inputs(spark)
    metadata, users, items = case._model_parts
    write("allow_list", case.allow)
    write("deny_list", case.deny)
    write("item_lookup_cells", case.item_cells)
    write("user_lookup_cells", case.user_cells.unionByName(lookup_cells(spark, [("u8", "x1")])))
    write("model_metadata", metadata)
    write("user_factors", users.unionByName(spark.createDataFrame([(7, [1.0])], users.schema)))
    write("item_factors", items)
    store, aside = str(tmp_path / "store"), str(tmp_path / "aside")
    common = ["--inputs", str(tmp_path / "in"), "--store", store]

    cli.main([*common, "--run-id", "1", "--set-aside", aside])
    assert published() == EXPECTED_PACKED
    assert [x.row_key for x in spark.read.parquet(f"{aside}/lookup_cells").collect()] == ["u8"]
    assert [x.id for x in spark.read.parquet(f"{aside}/vectors").collect()] == [7]

    # a new key for user 1, written a month later
    later = lookup_cells(spark, [("u1b", 1)]).withColumn("ts", F.lit("2026-02-01").cast("timestamp"))
    write("user_lookup_cells", later, "append")
    cli.main([*common, "--run-id", "2", "--since", "2026-01-15 00:00:00"])
    want = {**EXPECTED_PACKED, "u1b": EXPECTED_PACKED["u1"]}
    assert published() == want

    # u8 gets a valid id; the second call has nothing new to do
    write("user_lookup_cells", later.withColumn("row_key", F.lit("u8")), "append")
    for _ in range(2):
        cli.main([*common, "--stream", str(tmp_path / "checkpoint")])
        assert published() == {**want, "u8": EXPECTED_PACKED["u1"]}


@pytest.mark.parametrize("args", [[], ["--run-id", "1", "--stream", "c"], ["--stream", "c", "--since", "2026-01-01"]])
def test_unclear_arguments_are_refused(args):
    with pytest.raises(SystemExit):
        cli.parse_args(["--store", "s", *args])


def test_inputs_are_opened_when_used(spark, tmp_path):
    golden_inputs(spark).allow.write.parquet(str(tmp_path / "allow_list.parquet"))
    assert jobs.key_list_lines(spark, str(tmp_path)).count() == 8
