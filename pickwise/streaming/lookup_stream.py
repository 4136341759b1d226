"""Recommendations kept current while user lookup cells stream in.

User lookup cells arrive continuously, in any order and batching.  A
streaming aggregation keeps, per user key, the current ``lookup:lookup_id``
cell (latest ``ts``) in Spark's fault-tolerant state store and, in update
mode, emits the keys whose cell changed in each micro-batch.  For those keys
only, ``foreachBatch`` scores the users against the static catalogue and
upserts the result table:

* a key whose current id is valid and keeps picks gets its packed list;
* a key whose current value is invalid, or whose picks were all filtered
  out, gets back the list that other writers left in the store, if any, so a
  list of this stream does not linger.

Each micro-batch is a run of its own in the cell store, named after the stream's
checkpoint folder and the epoch, so replaying an epoch after a restart rewrites
the same partition: no user is lost or doubled, and runs of other writers stay.
The stream's checkpoint records the committed position and the state; a stream
that starts anew needs a new checkpoint folder.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickwise.functions.ids import parse_model_id
from pickwise.operators.recs import REC_FAMILY, REC_QUALIFIER
from pickwise.plans.batch import RecommendationRun
from pickwise.plans.inputs import RecInputs
from pickwise.plans.store import CellStore
from pickwise.session import passing_work_tables, work_table
from pickwise.sources.tables import is_folder

USER_BUCKETS = 256

CELL_STREAM_SCHEMA = "row_key string, family string, qualifier string, value string, ts timestamp"


def stream_cells(spark: SparkSession, table: str) -> DataFrame:
    """The cells of Parquet table ``table`` as a stream of its files.

    A file stream watches a folder: the table's own, or for a table of one file
    the folder around it, with a pattern that keeps it to that file.
    """
    reader = spark.readStream.schema(CELL_STREAM_SCHEMA)
    if is_folder(spark, table):
        return reader.parquet(table)
    folder, name = os.path.split(table)
    return reader.option("pathGlobFilter", name).parquet(folder)


def current_lookup_stream(cells: DataFrame) -> DataFrame:
    """Streaming current lookup cell per user key: ``row_key, value, ts``.

    A stateful aggregation with partial (map-side) combining per
    micro-batch; the state holds one row per key.
    """
    lookup = cells.where((F.col("family") == "lookup") & (F.col("qualifier") == "lookup_id"))
    return lookup.groupBy("row_key").agg(
        F.max_by(F.struct("value", "ts"), F.col("ts")).alias("_cur")
    ).select("row_key", F.col("_cur.value").alias("value"), F.col("_cur.ts").alias("ts"))


def _lists(cells: DataFrame) -> DataFrame:
    """The published lists among ``cells``: ``user_key, value``."""
    found = cells.where((F.col("family") == REC_FAMILY) & (F.col("qualifier") == REC_QUALIFIER))
    return found.select(F.col("row_key").alias("user_key"), "value")


class UserBuckets:
    """Valid user vectors, stored once in ``n`` folders by id.

    ``of(ids)`` reads only the folders that those ids fall into, so a small
    micro-batch costs little whatever the number of users.
    """

    def __init__(self, users: DataFrame, n: int):
        self.n = n
        bucketed = users.withColumn("bucket", self._bucket()).repartition(n, "bucket")
        self.users = work_table(bucketed, "user-vectors", partition_by="bucket")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(self.n)).cast("int")

    def of(self, ids: DataFrame) -> DataFrame:
        """``id, features`` of the users among ``ids (id)``."""
        used = [row.bucket for row in ids.select(self._bucket().alias("bucket")).distinct().collect()]
        return self.users.where(F.col("bucket").isin(used)).drop("bucket").join(ids, "id", "left_semi")


class _Publisher:
    """``foreachBatch`` handler: score the batch's users and upsert them."""

    def __init__(
        self,
        inputs: RecInputs,
        store: CellStore,
        k: int,
        base: RecommendationRun,
        writer: str,
        users: UserBuckets | None,
    ):
        self.writer = writer
        self.users = users
        self.inputs = inputs
        self.store = store
        self.k = k
        self.base = base

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        current = batch.select(
            F.col("row_key").alias("user_key"),
            parse_model_id(F.col("value")).alias("user_id"),
            F.col("ts"),
        ).persist()
        try:
            lookup = current.where(F.col("user_id").isNotNull()).select("user_key", "user_id")
            run = RecommendationRun(self.inputs, self.k, user_lookup=lookup)
            run.share_item_side(self.base)
            if self.users is not None:
                run.valid_users = self.users.of(lookup.select(F.col("user_id").alias("id")))
            with passing_work_tables(self.inputs.spark):
                left = _lists(self.store.current(without_writer=self.writer)).withColumn("has_left", F.lit(True))
                left = left.join(current.select("user_key"), "user_key", "left_semi")
                value = F.coalesce("packed", "value")
                cells = current.join(run.packed, "user_key", "left").join(left, "user_key", "left").select(
                    F.col("user_key").alias("row_key"),
                    F.lit(REC_FAMILY).alias("family"),
                    F.lit(REC_QUALIFIER).alias("qualifier"),
                    value.alias("value"),
                    F.col("ts"),
                    (value.isNull() & F.col("has_left").isNull()).alias("deleted"),
                )
                self.store.write_run(int(epoch_id) + 1, cells, writer=self.writer)
        finally:
            current.unpersist()


class UserRecommendationStream:
    """The streaming job over static lists, lookups and model.

    With ``cache_item_side`` the catalogue side (eligible item keys, valid
    item vectors and their packed blocks) is built, measured and cached once
    for the life of the stream
    instead of once per micro-batch; call ``release`` after the query ends.
    A cached block lost with an executor is recomputed from its plan.

    With ``user_buckets`` the user vectors are first stored in that many
    folders, and a micro-batch reads only those of its users.  This pays for
    a stream that goes on for many small batches.
    """

    def __init__(self, inputs: RecInputs, k: int = 3, cache_item_side: bool = True, user_buckets: int | None = None):
        self.inputs = inputs
        self.k = k
        self.base = RecommendationRun(inputs, k)
        self._cached: list[DataFrame] = []
        self.users = UserBuckets(self.base.valid_users, user_buckets) if user_buckets else None
        if cache_item_side:
            for name in ("eligible_keys", "valid_items", "item_side"):
                df = getattr(self.base, name).persist()
                self.base.__dict__[name] = df
                self._cached.append(df)

    def start(
        self,
        cell_stream: DataFrame,
        store_path: str,
        checkpoint_path: str,
        available_now: bool = False,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start consuming ``cell_stream`` (streaming user lookup cells).

        With ``available_now`` the query processes everything available and
        stops, which suits scheduled catch-up runs; otherwise it runs
        continuously, every ``processing_time`` if given.
        """
        store = CellStore(self.inputs.spark, store_path)
        store.ensure()
        name = f"stream-{sha256(checkpoint_path.encode()).hexdigest()[:16]}"
        writer = (
            current_lookup_stream(cell_stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(_Publisher(self.inputs, store, self.k, self.base, name, self.users))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def release(self) -> None:
        """Drop the cached catalogue side."""
        for df in self._cached:
            df.unpersist()
        self._cached = []


def start_user_recommendation_stream(
    inputs: RecInputs,
    cell_stream: DataFrame,
    store_path: str,
    checkpoint_path: str,
    k: int = 3,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream without caching; returns the running query."""
    stream = UserRecommendationStream(inputs, k, cache_item_side=False)
    return stream.start(cell_stream, store_path, checkpoint_path, available_now, processing_time)


def published_lists(store_path: str, inputs: RecInputs) -> DataFrame:
    """The lists currently published by the stream: ``user_key, packed``."""
    return _lists(CellStore(inputs.spark, store_path).current()).withColumnRenamed("value", "packed")
