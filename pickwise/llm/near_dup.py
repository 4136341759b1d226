"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its runs of ``words`` lower-cased words, and two
documents are linked if the sets' overlap (intersection over union) reaches
``percent``.  Documents with equal sets are folded into one first.

The forest has ``TREES`` orders of the signature.  In each order, documents
with a common prefix are neighbours: ``SHALLOW`` equal values make a region,
and where a region is dense enough to have further regions inside, these take
``DEEP`` values.

1. Each document is compared with the first one of each of its regions.  This
   connects most of every group of copies with a few comparisons a document.
2. Where a region still holds several unconnected groups, their members are
   compared across the groups: bit sketches rule out what is clearly below the
   limit, the rest is compared exactly.

Every link is confirmed on the full sets.  A pair at exactly 85 % shares no
region with a probability of 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.components import components
from pickwise.llm.tables import list_column, written
from pickwise.llm.words import mix, shingles

TREES, SHALLOW, DEEP = 16, 4, 8
SKETCH_BITS = 1024

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 32, max(SKETCH_BITS, TREES * DEEP), np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, len(_FACTORS), np.uint32)
_PLACES = _draw.integers(0, 1 << 63, DEEP, np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(runs: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of the set under each of ``size`` hash functions."""
    values = (runs >> np.uint64(32)).astype(np.uint32)
    best = np.full(size, 0xFFFFFFFF, np.uint32)
    step = max(64, 65536 // size)
    for start in range(0, len(values), step):
        hashed = values[None, start : start + step] * _FACTORS[:size, None]
        hashed += _SHIFTS[:size, None]
        np.minimum(best, hashed.min(axis=1), out=best)
    return best


def _regions(signature: np.ndarray, depth: int) -> np.ndarray:
    """A key for each tree's prefix of ``depth`` values."""
    prefixes = signature[: TREES * DEEP].reshape(TREES, DEEP)[:, :depth].astype(np.uint64)
    keys = (prefixes * _PLACES[:depth]).sum(axis=1, dtype=np.uint64) + np.arange(TREES, dtype=np.uint64)
    return mix(keys).view(np.int64)


def _sketch(runs: np.ndarray) -> np.ndarray:
    bits = (_signature(runs, SKETCH_BITS) >> np.uint32(9)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


_SIGNED = "id long, n_shingles long, set_a long, set_b long, near array<long>, close array<long>"
_FULL = "id long, n_runs int, runs array<long>, bits array<long>, near array<long>"
_none = np.empty(0, np.int64)


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, firsts, seconds, near, close = [], [], [], [], []
        for text in batch.column(1):
            runs = shingles(text.as_py(), words)
            signature = _signature(runs, TREES * DEEP)
            sizes.append(len(runs))
            firsts.append(runs.sum(dtype=np.uint64))
            seconds.append(mix(runs).sum(dtype=np.uint64))
            near.append(_regions(signature, SHALLOW) if len(runs) else _none)
            close.append(_regions(signature, DEEP) if len(runs) else _none)
        sums = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (firsts, seconds)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *sums, list_column(near, pa.int64()), list_column(close, pa.int64())],
            ["id", "n_shingles", "set_a", "set_b", "near", "close"],
        )


def _full(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = [shingles(text.as_py(), words) for text in part.column(1)]
            near = [_regions(_signature(x, TREES * DEEP), SHALLOW) for x in sets]
            sizes = pa.array([len(x) for x in sets], pa.int32())
            columns = [[x.view(np.int64) for x in sets], [_sketch(x) for x in sets], near]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), sizes, *(list_column(x, pa.int64()) for x in columns)], ["id", "n_runs", "runs", "bits", "near"]
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full sets overlap by ``percent`` or more.

    Sets of too different sizes can't, so these pairs go before the sets join them.
    """
    left, right = (sets.select(F.col("id").alias(x), F.col("n_runs").alias(f"n_{x}")) for x in "ab")
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")
    left, right = (sets.select(F.col("id").alias(x), F.col("runs").alias(f"runs_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * union).select("a", "b")


def _unlike(percent: int) -> Column:
    """Whether two sketches differ in more bits than any pair to link does (by four standard deviations)."""
    share = (100 - percent) / 200
    most = SKETCH_BITS * share + 4 * sqrt(SKETCH_BITS * share * (1 - share))
    different = sum(F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(SKETCH_BITS // 64))
    return different > int(most)


def _across(regions: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Likely pairs of a region between documents that ``groups`` doesn't connect yet.

    Each region's largest group is only compared with the others, so a large
    group of copies costs its size times the number of outsiders.
    """
    placed = regions.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    sizes = placed.groupBy("region", "component_id").count()
    mixed = sizes.groupBy("region").agg(F.max(F.struct("count", "component_id")).alias("main"), F.count("*").alias("groups"))
    mixed = mixed.where("groups > 1").select("region", F.col("main.component_id").alias("main"))
    placed = placed.join(mixed, "region").join(sets.select("id", "bits", "near").dropDuplicates(["id"]), "id")
    # regions of a pair come in tree order; only the first common one counts
    earlier = (F.slice(F.col(f"{x}.near"), 1, F.col("x.tree")) for x in "xy")
    return (
        placed.where("component_id != main").alias("x")
        .join(
            placed.alias("y"),
            (F.col("x.region") == F.col("y.region"))
            & (F.col("x.component_id") != F.col("y.component_id"))
            & ((F.col("y.component_id") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
            & ~_unlike(percent)
            & ~F.arrays_overlap(*earlier),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, and the document
    with that id is kept.  A text with fewer than ``words`` words is one run; a
    null or wordless text is linked with nothing.  Rows that repeat an id share
    its component; a row without an id stands alone and is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = written(texts.mapInArrow(lambda x: _signed(x, words), _SIGNED), "signatures")

    linkable = signed.where("n_shingles > 0 and id is not null")
    same = linkable.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    firsts = written(linkable.join(same, ["set_a", "set_b"]).select("id", "first", "near", "close"), "sets")
    copies = firsts.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    firsts = firsts.where("id = first")

    def shared(kind: str, rows: DataFrame) -> DataFrame:
        rows = rows.select("id", F.posexplode(kind).alias("tree", "region"))
        regions = rows.groupBy("region").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        return rows.join(regions.where("first < last").drop("last"), "region")

    near = written(shared("near", firsts), "regions")
    members = written(near.select("id").distinct(), "members")
    close = shared("close", firsts.join(members, "id", "left_semi"))
    pairs = near.select("id", "first").unionByName(close.select("id", "first")).where("id != first").distinct()
    sets = written(texts.join(members, "id", "left_semi").mapInArrow(lambda x: _full(x, words), _FULL), "full-sets")

    links = _confirmed(pairs.toDF("a", "b"), sets, percent)
    groups = components(links)
    across = _confirmed(_across(near.drop("first"), groups, sets, percent), sets, percent)
    found = components(groups.toDF("a", "b").unionByName(across).unionByName(copies))

    out = signed.select("id", "n_shingles").join(found, "id", "left")
    component = F.coalesce("component_id", "id")
    kept = F.coalesce(component == F.col("id"), F.lit(True))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), kept.alias("kept"))
