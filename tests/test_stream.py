"""The streaming job ends where the batch job does, across restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pickwise import jobs
from pickwise.plans.inputs import RecInputs
from pickwise.sources.tables import read_table
from pickwise.streaming.lookup_stream import (
    CELL_STREAM_SCHEMA,
    UserBuckets,
    UserRecommendationStream,
    published_lists,
    start_user_recommendation_stream,
)


def test_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.user_key: r.packed for r in jobs.stream_user_recommendations(spark, folder).collect()}
    want = {r.user_key: r.packed for r in jobs.batch_recommendations(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("rows", [None, 0])
def test_stream_reads_a_lookup_table_of_part_files(spark, data_dir, tmp_path, rows):
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "user_lookup_cells.parquet":
            os.symlink(os.path.join(source, name), tmp_path / name)
    cells = read_table(spark, source, "user_lookup_cells")
    cells = cells.repartition(3) if rows is None else cells.limit(rows)
    cells.write.parquet(str(tmp_path / "user_lookup_cells.parquet"))
    got = {r.user_key: r.packed for r in jobs.stream_user_recommendations(spark, str(tmp_path)).collect()}
    want = {r.user_key: r.packed for r in jobs.batch_recommendations(spark, str(tmp_path)).collect()}
    assert got == want and bool(got) == (rows is None)


def test_restart_resumes_without_loss_or_doubles(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    inputs = RecInputs.from_folder(spark, folder)
    cells = read_table(spark, folder, "user_lookup_cells")
    # Arrival order is the reverse of time: newer versions come first, so the
    # later batch must not overwrite them with its older cells.
    staged = str(tmp_path / "staged")
    for part, cond in ((0, F.col("ts") >= "2025-06-01"), (1, ~(F.col("ts") >= "2025-06-01"))):
        cells.where(cond).coalesce(1).write.parquet(os.path.join(staged, f"part{part}"))
    watched = tmp_path / "incoming"
    watched.mkdir()

    def arrive(part):
        src = os.path.join(staged, f"part{part}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), watched / f"p{part}-{name}")

    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(CELL_STREAM_SCHEMA).parquet(str(watched))
        start_user_recommendation_stream(inputs, stream, store, ckpt, available_now=True).awaitTermination()

    arrive(0)
    run()
    assert published_lists(store, inputs).count() > 0
    # the job stops; more cells arrive; the restart resumes from the checkpoint
    arrive(1)
    run()
    got = published_lists(store, inputs).collect()
    assert len(got) == len({r.user_key for r in got})
    want = {r.user_key: r.packed for r in jobs.batch_recommendations(spark, folder).collect()}
    assert {r.user_key: r.packed for r in got} == want
    # replaying the last committed run changes nothing
    run()
    assert {r.user_key: r.packed for r in published_lists(store, inputs).collect()} == want


def test_a_batch_reads_only_the_vectors_of_its_users(spark):
    vectors = spark.range(500).select("id", F.array(F.col("id").cast("double")).alias("features"))
    buckets = UserBuckets(vectors, 50)
    found = buckets.of(spark.createDataFrame([(3,), (3,), (77,), (9999,)], "id int"))
    assert sorted(tuple(x) for x in found.collect()) == [(3, [3.0]), (77, [77.0])]
    folders = {os.path.dirname(x) for x in buckets.users.inputFiles()}
    read = found.select(F.input_file_name()).distinct().count()
    assert len(folders) > 40 and read <= 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan
    assert buckets.of(spark.createDataFrame([], "id int")).count() == 0


def test_stream_over_stored_user_vectors_equals_batch(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    inputs = RecInputs.from_folder(spark, folder)
    cells = read_table(spark, folder, "user_lookup_cells")
    cells.repartition(2).write.parquet(str(tmp_path / "cells"))
    stream = spark.readStream.schema(CELL_STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "cells"))
    job = UserRecommendationStream(inputs, user_buckets=8)
    job.start(stream, str(tmp_path / "store"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    job.release()
    got = {x.user_key: x.packed for x in published_lists(str(tmp_path / "store"), inputs).collect()}
    assert got == {x.user_key: x.packed for x in jobs.batch_recommendations(spark, folder).collect()}
