"""Link near-equal vectors of the same label over a pruned neighbour graph.

1. Equal vectors are folded into one.
2. Some vectors are drawn as centres, about one for ``SHARD`` vectors.  Centres
   that are linked, directly or over others, make up one shard, so a large group of
   near copies stays together.  Every vector joins its ``OVERLAP`` nearest shards
   of its label.  A sample of vectors is compared with their whole label first: the
   overlap grows until each linked pair found there shares a shard, and where
   that costs more than it saves, the label is one shard.  A shard of more than
   ``SHARD_LIMIT`` vectors is split into blocks, and each two blocks are searched
   together.
3. Each shard links its vectors to their nearest ones and prunes these links
   robustly: a neighbour is left out if a nearer one is much closer to it.  The lists
   that a vector has in several shards are united.
4. Every vector is searched in its shards.  The search starts at the vector's
   own place and at medoids of the shard, follows the best vectors found so far, and from there on everything in range.
5. Each shard audits a sample of its vectors against a full comparison.  If the
   search has missed any link, the shard is compared in full instead.

Links are confirmed in double precision.  They are counted and joined up where
they are found, in the first shard that both vectors share, so pairs are never
written out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.components import components
from pickwise.llm.tables import list_column, written

SHARD, SHARD_LIMIT, MAX_CENTRES, OVERLAP = 1000, 8000, 16_384, 3
NEAREST, DEGREE, DETOUR = 48, 24, 3
SAMPLED, SAMPLED_BY_CENTRE = 256, 8
MEDOIDS, MIN_STEPS, SLACK, QUERIES, AUDITED = 8, 8, 0.1, 256, 64

_PLACED = "id long, copies long, vector array<double>, shards array<long>"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vector: np.ndarray) -> np.ndarray:
    vector = vector / np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def joined_centres(centres: np.ndarray, least: float) -> np.ndarray:
    """A number for each centre that it shares with all centres it is linked to, directly or over others."""
    groups = np.full(len(centres), -1)
    for first in range(len(centres)):
        waiting = np.array([first] if groups[first] < 0 else [], np.int64)
        groups[waiting] = first
        while len(waiting):
            head, waiting = waiting[:QUERIES], waiting[QUERIES:]
            near = np.flatnonzero((centres @ centres[head].T >= least).any(axis=1) & (groups < 0))
            groups[near] = first
            waiting = np.concatenate([waiting, near])
    return groups


class Shards(NamedTuple):
    """The shards of a label: their centres, shard by shard, where each shard's centres start, and how many a vector joins."""

    centres: np.ndarray
    starts: np.ndarray
    overlap: int

    def ranks(self, units: np.ndarray) -> np.ndarray:
        """The place of each shard (columns) among those nearest to each unit vector (rows), from 1."""
        likeness = np.maximum.reduceat(units @ self.centres.T, self.starts, axis=1)
        ranks = np.empty(likeness.shape, np.int64)
        np.put_along_axis(ranks, np.argsort(-likeness, axis=1, kind="stable"), np.arange(1, len(self.starts) + 1)[None], 1)
        return ranks

    def widened(self, overlap: int) -> Shards:
        """With at least this overlap, or one shard if comparing all vectors costs no more than that."""
        overlap = max(overlap, self.overlap)
        if overlap**2 >= len(self.starts):
            return Shards(self.centres[:1], self.starts[:1], 1)
        return self._replace(overlap=overlap)


def _shards(centres: np.ndarray, least: float) -> Shards:
    groups = joined_centres(centres, least)
    order = np.argsort(groups, kind="stable")
    return Shards(centres[order], np.unique(groups[order], return_index=True)[1], OVERLAP).widened(OVERLAP)


def _overlaps(batches, shards: dict[tuple[int, int], Shards], samples: dict[tuple[int, int], np.ndarray], least: float):
    """By label, the overlap at which all vectors share a shard with each sampled vector that they are linked to."""
    ranks = {key: shards[key].ranks(units) for key, units in samples.items()}
    most: dict[tuple[int, int], int] = {}
    for batch in batches:
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
            key = label, len(vector)
            if key not in samples:
                continue
            unit = _unit(vector.values.to_numpy(zero_copy_only=False).astype(float))
            linked = samples[key] @ unit >= least
            if linked.any():
                shared = np.maximum(shards[key].ranks(unit[None]), ranks[key][linked]).min(axis=1)
                most[key] = max(most.get(key, 0), int(shared.max()))
    rows = [{"label": label, "length": length, "overlap": overlap} for (label, length), overlap in most.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([(x, pa.int64()) for x in ("label", "length", "overlap")]))


def _placed(batches, shards: dict[tuple[int, int], tuple[int, Shards]]):
    """Unit vectors with the numbers of their nearest shards; a label's shards are numbered from its first one."""
    for batch in batches:
        units, places = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
            units.append(_unit(vector.values.to_numpy(zero_copy_only=False).astype(float)))
            first, own = shards[label, len(vector)]
            places.append(first + np.flatnonzero(own.ranks(units[-1][None])[0] <= own.overlap))
        columns = [batch.column("id"), batch.column("copies"), list_column(units, pa.float64()), list_column(places, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "vector", "shards"])


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each unit vector: up to ``DEGREE`` near ones in different directions, and links back."""
    out = []
    count = min(NEAREST, len(vectors) - 1)
    for start in range(0, len(vectors), QUERIES):
        likeness = vectors[start : start + QUERIES] @ vectors.T
        likeness[np.arange(len(likeness)), start + np.arange(len(likeness))] = -np.inf
        nearest = np.argpartition(-likeness, max(0, count - 1), axis=1)[:, :count]
        nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(likeness, nearest, 1), axis=1), 1)
        for own, row in zip(likeness, nearest):
            distance, between = 1 - own[row], 1 - vectors[row] @ vectors[row].T
            kept, open_rows = [], np.ones(len(row), bool)
            while len(kept) < DEGREE and open_rows.any():
                best = int(np.argmax(open_rows))
                kept.append(row[best])
                open_rows &= DETOUR * between[best] > distance
                open_rows[best] = False
            out.append(kept)
    back = [[] for _ in out]
    for at, own in enumerate(out):
        for neighbour in own:
            if len(back[neighbour]) < DEGREE:
                back[neighbour].append(at)
    return [np.unique(np.array(own + more, np.int64)) for own, more in zip(out, back)]


def _graph(shard: pa.Table) -> pa.Table:
    ids = shard.column("id").to_numpy()
    neighbours = [ids[x] for x in pruned_neighbours(_matrix(shard.column("vector")))]
    return pa.table({"id": ids, "neighbours": list_column(neighbours, pa.int64())})


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where those of ``wanted`` that are in the sorted ``ids`` are."""
    found = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return found[ids[found] == wanted]


def fill_up(neighbours: list[np.ndarray]) -> np.ndarray:
    """The lists as rows of one array, filled up with the row's own place."""
    lists = np.tile(np.arange(len(neighbours))[:, None], max(1, *map(len, neighbours), 1))
    for row, own in zip(lists, neighbours):
        row[: len(own)] = own
    return lists


def range_search(vectors: np.ndarray, lists: np.ndarray, places: np.ndarray, least: float) -> np.ndarray:
    """Which vectors (columns) the search finds within ``least`` of those at ``places`` (rows).

    ``lists`` has the places of each vector's neighbours, from ``fill_up``.
    """
    parts = np.array_split(np.arange(len(vectors)), min(MEDOIDS, len(vectors)))
    medoids = [x[np.argmax(vectors[x] @ vectors[x].sum(axis=0))] for x in parts]
    queries = vectors[places]
    seen = np.full((len(queries), len(vectors)), -np.inf)
    seen[:, medoids] = queries @ vectors[medoids].T
    seen[np.arange(len(places)), places] = 1
    waiting = seen > -np.inf
    step = 0
    while True:
        rank = np.where(waiting, seen, -np.inf)
        follow = waiting & (seen >= least - SLACK)
        if step < MIN_STEPS:
            best = rank.argmax(axis=1)
            follow[np.arange(len(best)), best] |= waiting[np.arange(len(best)), best]
        elif not follow.any():
            return seen >= least
        step += 1
        waiting &= ~follow
        row, node = np.nonzero(follow)
        reached = np.zeros(seen.shape, bool)
        reached[np.repeat(row, lists.shape[1]), lists[node].ravel()] = True
        row, node = np.nonzero(reached & np.isinf(seen))
        seen[row, node] = np.einsum("ij,ij->i", queries[row], vectors[node])
        waiting[row, node] = True


def _join_up(groups: np.ndarray, row: np.ndarray, node: np.ndarray) -> np.ndarray:
    """``groups`` after joining those of ``row`` and ``node``, pair by pair."""
    pairs = np.unique(np.stack([groups[row], groups[node]]), axis=1)
    root = np.arange(len(groups))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in pairs[:, pairs[0] != pairs[1]].T.tolist():
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return np.array([find(x) for x in range(len(root))])[groups]


def _links(shard: pa.Table, least: float) -> pa.Table:
    """For each vector the links that this shard counts, and the smallest id it is joined to."""
    shard = shard.sort_by("id")
    ids, copies, blocks = (shard.column(x).to_numpy() for x in ("id", "copies", "block"))
    vectors, shards, (number, low, high) = _matrix(shard.column("vector")), shard.column("shards").to_pylist(), (
        shard.column(x)[0].as_py() for x in ("shard", "low", "high")
    )
    lists = fill_up([_places(ids, x.values.to_numpy()) for x in shard.column("neighbours")])

    sample = np.linspace(0, len(ids) - 1, min(AUDITED, len(ids))).astype(int)
    complete = (range_search(vectors, lists, sample, least) == (vectors[sample] @ vectors.T >= least)).all()
    # a pair counts in the first shard that both vectors share, and there in its own two blocks
    earlier = [{x for x in own if x < number} for own in shards]
    counts, groups = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), QUERIES):
        places = np.arange(start, min(start + QUERIES, len(ids)))
        found = range_search(vectors, lists, places, least) if complete else vectors[places] @ vectors.T >= least
        row, node = np.nonzero(found)
        row += start
        own = (row != node) & (np.minimum(blocks[row], blocks[node]) == low) & (np.maximum(blocks[row], blocks[node]) == high)
        row, node = row[own], node[own]
        groups = _join_up(groups, row, node)
        first = np.fromiter((earlier[a].isdisjoint(earlier[b]) for a, b in zip(row.tolist(), node.tolist())), bool, len(row))
        np.add.at(counts, row[first], copies[node[first]])
    return pa.table({"id": ids, "n_links": counts, "low": ids[groups]})


def _by_label(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Unit vectors by label and length, in the order of their ids."""
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for row in vectors.select("label", "length", "vector").orderBy("label", "length", "id").toLocalIterator():
        found.setdefault((row["label"], row["length"]), []).append(_unit(np.array(row["vector"])))
    return {key: np.array(own) for key, own in found.items()}


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors (vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and their cosine is
    ``least`` or more.  ``component_id`` is the smallest id reachable over links
    and the vector with that id is kept.  Vectors that are null, zero or hold a
    null or non-finite component, and rows without a label or id, are linked
    with nothing, as are vectors of different lengths.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("id is not null and label is not null").where(finite & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumns({"key_a": F.xxhash64("vector", F.lit(1)), "key_b": F.xxhash64("vector", F.lit(2))})
    keys = ["label", "key_a", "key_b"]
    equal = written(usable.groupBy(keys).agg(F.min("id").alias("first"), F.count("*").alias("copies")), "equal-vectors")
    firsts = usable.join(equal, keys).where("id = first").dropDuplicates([*keys, "id"])
    firsts = written(firsts.select("id", "copies", "label", "vector"), "vectors")

    # a vector's chance to be a centre depends on its id alone, and each label has at least one
    sizes = firsts.groupBy("label", F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.min("id").alias("lowest"))
    share = min(1 / SHARD, MAX_CENTRES / max(1, firsts.count()))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * share
    chosen = firsts.withColumn("length", F.size("vector")).join(sizes, ["label", "length"]).where(drawn | (F.col("id") == F.col("lowest")))
    shards = {key: _shards(own, least) for key, own in _by_label(chosen).items()}

    split = [(*key, share * min(SAMPLED_BY_CENTRE, SAMPLED / len(x.centres))) for key, x in shards.items() if len(x.starts) > 1]
    if split:
        split = F.broadcast(spark.createDataFrame(split, "label long, length int, share double"))
        drawn = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_003)) < 1_000_003 * F.col("share")
        samples = _by_label(firsts.withColumn("length", F.size("vector")).join(split, ["label", "length"]).where(drawn))
        overlaps = firsts.select("label", "vector").mapInArrow(lambda x: _overlaps(x, shards, samples, least), "label long, length long, overlap long")
        for row in overlaps.groupBy("label", "length").agg(F.max("overlap").alias("overlap")).collect():
            key = row["label"], row["length"]
            shards[key] = shards[key].widened(row["overlap"])
    numbered, first = {}, 0
    for key, own in shards.items():
        numbered[key], first = (first, own), first + len(own.starts)

    placed = written(firsts.mapInArrow(lambda x: _placed(x, numbered), _PLACED), "placed")
    sizes = placed.select(F.explode("shards").alias("shard")).groupBy("shard").agg(F.ceil(F.count("*") / F.lit(SHARD_LIMIT // 2)).alias("blocks"))
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    members = placed.select("*", F.explode("shards").alias("shard")).join(sizes, "shard")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    graphs = members.groupBy("shard", "block").applyInArrow(_graph, "id long, neighbours array<long>")
    graph = graphs.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    searched = members.join(graph, "id").select("*", other)
    searched = searched.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    links = searched.groupBy("shard", "low", "high").applyInArrow(lambda x: _links(x, least), "id long, n_links long, low long")
    links = written(links, "vector-links")

    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("others"))
    copies = usable.join(equal, keys).join(counts, "first", "left")
    copies = written(copies.select("id", "first", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "copies")
    joined = links.select(F.col("id").alias("a"), F.col("low").alias("b")).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = copies.groupBy("id").agg(F.max("n_links").alias("n_links")).join(components(joined), "id", "left")
    out = vectors.select(F.col("vec_id").cast("long").alias("id")).join(found, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
