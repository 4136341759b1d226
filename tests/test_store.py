"""The run-partitioned result store: upserts, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pickwise import jobs
from pickwise.plans.batch import RecommendationRun
from pickwise.plans.inputs import RecInputs
from pickwise.plans.publish import publish_incremental, publish_run
from pickwise.plans.store import CellStore
from pickwise.session import work_table
from pickwise.sources.cells import current_cells

CELLS = "row_key string, family string, qualifier string, value string, ts timestamp"


def test_latest_version_wins_and_copies_count_once(spark, tmp_path):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    seed = spark.createDataFrame(
        [("r", "f", "q", "v1", t1), ("r", "f", "q", "v2", t2), ("r", "f", "q", "v2", t2),
         ("r", "f", "other", None, t1), ("s", "f", "q", "x", t1)],
        CELLS,
    )
    store = CellStore(spark, str(tmp_path / "s"))
    store.ensure(seed)
    got = {(r.row_key, r.qualifier): r.value for r in store.current().collect()}
    assert got == {("r", "q"): "v2", ("r", "other"): None, ("s", "q"): "x"}
    # a later run wins even with an older timestamp
    store.write_run(1, spark.createDataFrame([("r", "f", "q", "new", t1)], CELLS))
    got = {(r.row_key, r.qualifier): r.value for r in store.current().collect()}
    assert got[("r", "q")] == "new" and got[("s", "q")] == "x"


def test_publish_matches_stored_plus_run_and_is_idempotent(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    inputs = RecInputs.from_folder(spark, folder)
    path = str(tmp_path / "store")
    ts = dt.datetime(2027, 1, 1)
    first = sorted(publish_run(inputs, path, run_id=1, run_ts=ts).collect())

    stored = current_cells(inputs.store_cells)
    packed = jobs.batch_recommendations(spark, folder)
    expected = {(r.row_key, r.family, r.qualifier): r.value for r in stored.collect()}
    for r in packed.collect():
        expected[(r.user_key, "recommendation", "product")] = r.packed
    assert {(r.row_key, r.family, r.qualifier): r.value for r in first} == expected

    # a stop mid-run leaves a partial partition behind; the rerun replaces it
    CellStore(spark, path).write_run(
        1, spark.createDataFrame([("ghost", "recommendation", "product", "x", ts)], CELLS)
    )
    again = sorted(publish_run(inputs, path, run_id=1, run_ts=ts).collect())
    assert again == first


def test_incremental_upserts_only_changed_users(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    inputs = RecInputs.from_folder(spark, folder)
    since = "2026-07-01 00:00:00"
    changed = jobs.incremental_recommendations(spark, folder, since)
    full = {r.user_key: r.packed for r in jobs.batch_recommendations(spark, folder).collect()}
    rows = changed.collect()
    assert rows and all(full[r.user_key] == r.packed for r in rows)
    # every changed key that the full run publishes is re-published
    cells = inputs.user_cells.where("family = 'lookup' AND qualifier = 'lookup_id'").collect()
    latest = {}
    for c in cells:
        if c.row_key not in latest or c.ts > latest[c.row_key]:
            latest[c.row_key] = c.ts
    cutoff = dt.datetime(2026, 7, 1)
    changed_keys_all = {k for k, ts in latest.items() if ts >= cutoff}
    assert {r.user_key for r in rows} == changed_keys_all & set(full)

    path = str(tmp_path / "store")
    table = publish_incremental(inputs, path, 1, since).collect()
    before = {(r.row_key, r.family, r.qualifier): r.value for r in current_cells(inputs.store_cells).collect()}
    after = {(r.row_key, r.family, r.qualifier): r.value for r in table}
    changed_keys = {r.user_key for r in rows}
    for key, value in before.items():
        if key[0] not in changed_keys:
            assert after[key] == value
    for r in rows:
        assert after[(r.user_key, "recommendation", "product")] == r.packed


def test_the_named_table_shows_each_current_cell_once(spark, data_dir, tmp_path):
    inputs = RecInputs.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    path = str(tmp_path / "store")
    for run_id in (1, 2):
        current = publish_run(inputs, path, run_id=run_id, table="rec_results")
    left = current.count() - 1
    gone = current.limit(1).selectExpr("*", "timestamp'2026-01-01' as ts", "true as deleted")
    CellStore(spark, path).write_run(3, gone)
    shown = spark.table("rec_results")
    assert shown.count() == shown.dropDuplicates(["row_key", "family", "qualifier"]).count() == left
    assert sorted(map(tuple, shown.collect())) == sorted(map(tuple, CellStore(spark, path).current().collect()))
    spark.sql("DROP VIEW rec_results")


def test_writers_share_a_store(spark, tmp_path):
    """Runs count as later in the order in which they first came, whatever their numbers are."""
    store, now = CellStore(spark, str(tmp_path / "store")), dt.datetime(2025, 1, 1)

    def write(run_id, values, writer="batch"):
        rows = [(key, "f", "q", value, now) for key, value in values.items()]
        store.write_run(run_id, spark.createDataFrame(rows, CELLS), writer=writer)
        return {x.row_key: x.value for x in store.current().collect()}

    store.ensure()
    assert store.exists() and store.current().count() == 0
    assert write(20270109, {"a": "1", "b": "1"}) == {"a": "1", "b": "1"}
    assert write(1, {"b": "2"}, "stream") == {"a": "1", "b": "2"}
    assert write(20270110, {"a": "3"}) == {"a": "3", "b": "2"}
    assert write(20270110, {}) == {"a": "1", "b": "2"}
    with pytest.raises(ValueError, match="older than its run"):
        write(5, {"a": "4"})


class Stopped(Exception):
    """Stands for a job that ends before its log entry is written."""


def test_a_stopped_run_changes_nothing_for_readers(spark, tmp_path, monkeypatch):
    """Neither the first try of a run nor its repetition, of the newest run and of an older one."""
    store, now = CellStore(spark, str(tmp_path / "store")), dt.datetime(2025, 1, 1)
    store.ensure()

    def write(run_id, **values):
        store.write_run(run_id, spark.createDataFrame([(k, "f", "q", v, now) for k, v in values.items()], CELLS))

    def shown():
        return {x.row_key: x.value for x in CellStore(spark, store.path).current().collect()}

    write(1, a="1", b="1")
    write(2, b="2", c="2")
    before = {"a": "1", "b": "2", "c": "2"}
    for run_id, values, after in (
        (1, {"a": "1x", "b": "1x"}, {"a": "1x", "b": "2", "c": "2"}),
        (2, {"c": "2x"}, {"a": "1x", "b": "1x", "c": "2x"}),
        (3, {"d": "3"}, {"a": "1x", "b": "1x", "c": "2x", "d": "3"}),
    ):
        with monkeypatch.context() as m, pytest.raises(Stopped):
            m.setattr(store, "_enter", lambda change: (_ for _ in ()).throw(Stopped))
            write(run_id, **values)
        assert shown() == before and len(store.unused_folders()) == 2 * run_id - 1
        write(run_id, **values)
        assert shown() == after
        before = after


def test_writers_that_finish_together_are_both_entered(spark, tmp_path, monkeypatch):
    store, now = CellStore(spark, str(tmp_path / "store")), dt.datetime(2025, 1, 1)
    store.ensure()
    other = CellStore(spark, store.path)
    write = store._write

    def overtaken(cells):
        run, looked = write(cells), store._latest

        def latest():
            found = looked()
            monkeypatch.setattr(store, "_latest", looked)
            other.write_run(1, spark.createDataFrame([("a", "f", "q", "other", now)], CELLS), writer="stream")
            return found

        monkeypatch.setattr(store, "_latest", latest)
        return run

    monkeypatch.setattr(store, "_write", overtaken)
    store.write_run(1, spark.createDataFrame([("a", "f", "q", "own", now), ("b", "f", "q", "own", now)], CELLS))
    assert {x.row_key: x.value for x in store.current().collect()} == {"a": "own", "b": "own"}
    assert {x["place"] for x in store._latest()[1]} == {0, 1, 2}


def test_merging_keeps_current_cells_and_later_repetitions_right(spark, tmp_path):
    t1 = dt.datetime(2025, 1, 1)
    store = CellStore(spark, str(tmp_path / "a"))

    def cells(**values):
        return spark.createDataFrame([(k, "f", "q", v, t1) for k, v in values.items()], CELLS)

    def shown():
        return {x.row_key: x.value for x in store.current().collect()}

    store.ensure(cells(r="v1", s="x", gone="x"))
    store.write_run(1, cells(r="v2", t="v2"))
    store.write_run(2, cells(s=None).withColumn("deleted", F.lit(True)))
    store.write_run(3, cells(t="v3"))
    reading = store.current()
    store.merge_runs(gone=cells(gone=""))
    assert shown() == {"r": "v2", "t": "v3"}
    assert {x.row_key for x in reading.collect()} == {"r", "t", "gone"}
    assert len(store.unused_folders()) == 4 and sum(x["run"] is not None for x in store._latest()[1]) == 1
    store.merge_runs()
    store.write_run(1, cells(r="v2 again", t="v2 again", s="v2 again"))
    assert shown() == {"r": "v2 again", "t": "v3"}
    with pytest.raises(ValueError, match="older than its run"):
        store.write_run(0, cells(r="old"))
    store.write_run(4, cells(s="v4"))
    assert shown() == {"r": "v2 again", "t": "v3", "s": "v4"}


def test_upkeep_drops_departed_users_and_old_versions(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    inputs = RecInputs.from_folder(spark, folder)
    known = {x.row_key for x in inputs.user_cells.select("row_key").collect()}
    want = sorted(map(repr, (x for x in current_cells(inputs.store_cells).collect() if x.row_key in known)))
    for _ in range(2):
        found = jobs.maintain_result_store(spark, folder, str(tmp_path / "store"))
        assert sorted(map(repr, found.collect())) == want
    assert 0 < len(want) < current_cells(inputs.store_cells).count()


def test_a_nightly_run_and_a_stream_share_the_store(spark, data_dir, tmp_path):
    from pickwise.operators.recs import parse_stored_recs

    folder, cut = os.path.join(data_dir, "odd"), dt.datetime(2026, 1, 1)
    inputs = RecInputs.from_folder(spark, folder)
    night = inputs.with_user_cells(inputs.user_cells.where(F.col("ts") < F.lit(cut)))
    lists = {x.row_key: x.value for x in current_cells(inputs.store_cells).where("family = 'recommendation' and qualifier = 'product'").collect()}
    lists |= {x.user_key: x.packed for x in RecommendationRun(night).packed.collect()}
    streamed = {x.row_key for x in inputs.user_cells.where("family = 'lookup' and qualifier = 'lookup_id'").where(F.col("ts") >= F.lit(cut)).collect()}
    day = {x.user_key: x.packed for x in jobs.batch_recommendations(spark, folder).collect() if x.user_key in streamed}
    assert day and streamed - set(day)
    entries, _ = parse_stored_recs(spark.createDataFrame(list((lists | day).items()), "row_key string, value string"))
    want = sorted(map(tuple, entries.collect()))
    for _ in range(2):  # all of it again
        found = jobs.daily_store_cycle(spark, folder, cut, str(tmp_path / "daily"))
        assert sorted(map(tuple, found.collect())) == want


def test_folder_without_optional_tables(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    folder = tmp_path / "inputs"
    folder.mkdir()
    for name in ("allow_list", "deny_list", "item_lookup_cells", "user_lookup_cells",
                 "model_metadata", "user_factors", "item_factors"):
        os.symlink(os.path.join(src, f"{name}.parquet"), folder / f"{name}.parquet")
    inputs = RecInputs.from_folder(spark, str(folder))
    assert inputs.ratings is None and inputs.campaign is None and inputs.store_cells is None
    assert jobs.batch_recommendations(spark, str(folder)).count() == jobs.batch_recommendations(spark, src).count()


def test_times_without_zone_are_utc_in_any_session_zone(spark):
    from pickwise.plans.publish import utc_instant

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            vals = ["2026-07-01 00:00:00", "2026-07-01T00:00:00Z", "2026-07-01 02:00:00+02:00",
                    dt.datetime(2026, 7, 1)]
            row = spark.range(1).select(*[utc_instant(v).cast("long").alias(f"c{i}") for i, v in enumerate(vals)]).first()
            assert set(row) == {1782864000}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_python_steps_of_a_write_hold_few_bytes(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"row_key": ["a"], "value": [str(batch.nbytes)]})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 64 << 20)
    try:
        rows = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
        measured = rows.mapInArrow(sizes, "row_key string, value string")
        store = CellStore(spark, str(tmp_path / "store"))
        store.write_run(1, measured)
        for table in (work_table(measured, "sizes"), spark.read.parquet(f"{store.path}/cells")):
            found = [int(x.value) for x in table.collect()]
            assert sum(found) >= 20 << 20 and max(found) < 8 << 20
        assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch").rstrip("b")) == 64 << 20
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
