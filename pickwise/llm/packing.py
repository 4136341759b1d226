"""Pack documents into token sequences of a fixed length, best fit decreasing.

Documents are tokenized and closed with an end id; only those longer than a
sequence are cut, so that every piece but the first is a full sequence.

Pieces are placed from the longest to the shortest, each into the open sequence
with the tightest room that still takes it.  Pieces of equal length are alike,
so the plan needs only how many there are of each length: it is made on the
driver from at most ``capacity`` counts, places runs of equal pieces at once,
and gives the same sequences as placing documents one by one.  A segment tree
over the remaining capacities finds the tightest open sequences in logarithmic
time.  Spark then numbers the pieces of each length, and every task looks up
the places of its pieces, so no group of pieces is ever gathered.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import written
from pickwise.llm.tokens import CACHED_PIECES, TextEncoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, rank long"
_LENGTH_SHIFT = 44


class OpenSequences:
    """Ranges of open sequences by room, under a segment tree that tells which rooms exist."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._exists = [False] * (2 * self._leaves)
        self._ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        if count:
            self._ranges[room].append((first, count))
            self._update(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return ``(room, first, count)`` with the smallest room of ``length`` or more."""
        node = length + self._leaves
        while not self._exists[node]:
            while node % 2:  # the next subtree to the right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._exists[2 * node])
        room = node - self._leaves
        first, count = self._ranges[room].pop()
        self._update(room)
        return room, first, count

    def _update(self, room: int) -> None:
        node = room + self._leaves
        self._exists[node] = bool(self._ranges[room])
        while node > 1:
            node //= 2
            self._exists[node] = self._exists[2 * node] or self._exists[2 * node + 1]


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, in columns.

    A column holds: length and rank of its first piece (as one number), that
    rank, its first sequence, pieces in each sequence, offset of the first.
    """
    sequences, opened, places = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = sequences.take_tightest(length)
            if found is None:
                found = capacity, opened, -(-left // (capacity // length))
                opened += found[2]
            room, first, count = found
            each = room // length
            places.append(((length << _LENGTH_SHIFT) + rank, rank, first, each, capacity - room))
            full = min(count, left // each)
            sequences.add(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < count:
                sequences.add(room - left * length, first + full, 1)
                sequences.add(room, first + full + 1, count - full - 1)
                left = 0
    return np.array(sorted(places), np.int64).reshape(-1, 5).T


def _cut(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, keep_ids: bool, cached: int
) -> Iterator[pa.RecordBatch]:
    encoder, ranks, part = TextEncoder.load(tokenizer, cached), Counter(), TaskContext.get().partitionId()
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            pieces = []
            for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                ids += end
                start, stop = 0, (len(ids) // 4 - 1) % capacity + 1
                for piece in range(-(-len(ids) // (4 * capacity))):
                    own, length = ids[4 * start : 4 * stop], stop - start
                    pieces.append((doc_id, piece, start, length, crc32(own), own if keep_ids else None, part, ranks[length]))
                    ranks[length] += 1
                    start, stop = stop, stop + capacity
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            names = [x.split()[0] for x in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*pieces), kinds)], names)


def _place(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys, ranks, firsts, each, offsets = places
    for batch in batches:
        length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
        found = np.searchsorted(keys, (length << _LENGTH_SHIFT) + rank, "right") - 1
        nth = rank - ranks[found]
        sequence, offset = firsts[found] + nth // each[found], offsets[found] + nth % each[found] * length
        kept = batch.drop_columns(["rank"])
        yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    keep_ids: bool = True,
    cached_pieces: int = CACHED_PIECES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """A row for each piece of each document, with its place in a sequence.

    Columns: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id,
    offset``; ``ids`` holds little-endian unsigned 32-bit ids, or null without
    ``keep_ids``.  ``cached_pieces`` bounds the memory that a task spends on
    tokens of words it has met.  Null and empty texts are documents of the end id alone; rows
    that repeat a document, or have no id, are packed like any other.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    pieces = texts.mapInArrow(lambda x: _cut(x, tokenizer, end_id, capacity, keep_ids, cached_pieces), _PIECES)
    pieces = written(pieces, "pieces")
    # rank within the task's pieces of a length -> rank among all pieces of that length
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "counts")
    totals = {x["length"]: x["n"] for x in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = plan_sequences(totals, capacity)
    ranked = pieces.join(counts.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = _PIECES.replace(", part int, rank long", ", sequence_id long, offset long")
    return ranked.select(*columns, "rank").mapInArrow(lambda x: _place(x, places), schema)
