"""Cut out long passages that occur more than once in a corpus.

A window is ``window`` consecutive words of a document; each word in a window
that also starts anywhere else is removed.  Repeated windows are the deep inner
nodes of a suffix tree over all words.  The tree is built in parts:

* Documents are read in chunks of about ``CHUNK_WORDS`` words.
* Suffixes are dealt into groups by their first ``PREFIX`` words.  A prefix
  with more suffixes than fit one group is split by a longer prefix, so each
  group fits a task's memory, and equal windows always meet in one group.
* A group sorts its suffixes, cut off at the window's length.  Neighbours that
  are equal there share an inner node of that depth.
* Each chunk learns which of its windows are repeated, a bit for each.

Words are compared by 64-bit hashes within a group, whose prefix agrees as well.
A chunk sends a window that it holds several times only once, so a passage that
fills a third of the corpus is no heavier than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import written
from pickwise.llm.words import hash_runs, hash_words, split_words

CHUNK_WORDS = 400_000
GROUP_WINDOWS = 1_000_000
PREFIX, LONGER_PREFIX = 8, 20
SLOTS = 1024
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ipc = pa.ipc.IpcWriteOptions(compression="zstd")


def _windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash, slot and longer prefix of each window of a document, in three rows."""
    whole = hash_runs(hashes, window)
    if not len(whole):
        return np.empty((3, 0), np.uint64)
    short, longer = (hash_runs(hashes, min(x, window))[: len(whole)] for x in (PREFIX, LONGER_PREFIX))
    return np.stack([whole, short % np.uint64(SLOTS), longer])


def _chunks(batches: Iterator[pa.RecordBatch], text_column: str, window: int) -> Iterator[pa.RecordBatch]:
    """A row for each chunk: its number, its documents, and its windows counted by slot."""
    number, waiting, words, slots = TaskContext.get().partitionId() << 32, [], 0, np.zeros(SLOTS, np.int64)

    def row() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_ipc) as stream:
            stream.write_table(table)
        columns = {"chunk": [number], "docs": [sink.getvalue().to_pybytes()], "slots": [slots.tolist()]}
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        start = 0
        for at, text in enumerate(batch.column(text_column)):
            hashes = hash_words(split_words(text.as_py()))
            slots += np.bincount(_windows(hashes, window)[1].astype(np.int64), minlength=SLOTS)
            words += len(hashes)
            if words >= CHUNK_WORDS:
                waiting.append(batch.slice(start, at + 1 - start))
                yield row()
                number, waiting, words, slots, start = number + 1, [], 0, np.zeros(SLOTS, np.int64), at + 1
        if start < batch.num_rows:
            waiting.append(batch.slice(start))
    if waiting:
        yield row()


def _routes(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each slot its first group and the number of groups that it is split into."""
    first, parts, group, filled = np.zeros(SLOTS, np.int64), np.ones(SLOTS, np.int64), 0, 0
    for slot in range(SLOTS):
        count = counts.get(slot, 0)
        if filled and filled + count > GROUP_WINDOWS:
            group, filled = group + 1, 0
        first[slot], parts[slot] = group, max(1, -(-count // GROUP_WINDOWS))
        filled += count
        if parts[slot] > 1:
            group, filled = group + parts[slot], 0
    return first, parts


class _Chunk:
    """A chunk's documents and their distinct windows, ordered by group."""

    def __init__(self, docs: bytes, text_column: str, window: int, routes: tuple[np.ndarray, np.ndarray]):
        self.table = pa.ipc.open_stream(docs).read_all()
        self.n_words, each = [], []
        for text in self.table.column(text_column):
            words = hash_words(split_words(text.as_py()))
            self.n_words.append(len(words))
            each.append(_windows(words, window))
        self.ends = np.cumsum([x.shape[1] for x in each])
        hashes, slots, longer = np.concatenate(each, axis=1)
        self.hashes, index, self.inverse, self.counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        slots = slots[index].astype(np.int64)
        groups = routes[0][slots] + (longer[index] % routes[1][slots].astype(np.uint64)).astype(np.int64)
        self.order = np.argsort(groups, kind="stable")
        self.groups = groups[self.order]


def _sent(batches: Iterator[pa.RecordBatch], text_column: str, window: int, routes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, docs in zip(batch.column("chunk").to_pylist(), batch.column("docs")):
            chunk = _Chunk(docs.as_py(), text_column, window, routes)
            groups, starts = np.unique(chunk.groups, return_index=True)
            hashes = np.split(chunk.hashes[chunk.order], starts[1:]) if len(groups) else []
            columns = {"part": groups, "chunk": np.full(len(groups), number), "hashes": [x.tobytes() for x in hashes]}
            schema = pa.schema({"part": pa.int64(), "chunk": pa.int64(), "hashes": pa.binary()})
            yield pa.RecordBatch.from_pydict(columns, schema)


def _repeated(group: pa.Table) -> pa.Table:
    """For each chunk's windows in a group, whether another chunk holds them too."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("hashes")]
    hashes = np.concatenate(parts)
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    bits = [np.packbits(x).tobytes() for x in np.split(repeated, np.cumsum([len(x) for x in parts])[:-1])]
    return pa.table({"part": group.column("part"), "chunk": group.column("chunk"), "bits": pa.array(bits, pa.binary())})


def _without(text: str, removed: np.ndarray) -> str:
    """``text`` without the words marked in ``removed``, each with the white space after it."""
    data = text.encode("utf-8", "surrogatepass")
    starts = np.array([*(x.start() for x in _WORD.finditer(data)), len(data)])
    starts[0] = 0 if not removed[0] else starts[0]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    kept = [data[starts[a] : starts[b]] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(kept).decode("utf-8", "surrogatepass")


def _cut(batches: Iterator[pa.RecordBatch], text_column: str, window: int, routes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, found in zip(batch.column("docs"), batch.column("found").to_pylist()):
            chunk = _Chunk(docs.as_py(), text_column, window, routes)
            sizes = np.unique(chunk.groups, return_counts=True)[1].tolist()
            bits = [np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=n) for x, n in zip(found or [], sizes)]
            repeated = chunk.counts > 1
            repeated[chunk.order] |= np.concatenate([*bits, np.empty(0, np.uint8)]).astype(bool)
            starts = np.split(repeated[chunk.inverse], chunk.ends[:-1])
            texts, removed_counts = chunk.table.column(text_column).to_pylist(), []
            for at, (n_words, marks) in enumerate(zip(chunk.n_words, starts)):
                first = np.flatnonzero(marks)
                removed_counts.append(0)
                if len(first):
                    change = np.zeros(n_words + 1, np.int64)
                    change[first] += 1
                    change[first + window] -= 1
                    removed = np.cumsum(change)[:-1] > 0
                    texts[at], removed_counts[at] = _without(texts[at], removed), int(removed.sum())
            table = chunk.table.set_column(chunk.table.column_names.index(text_column), text_column, pa.array(texts, pa.string()))
            table = table.append_column("n_words", pa.array(chunk.n_words, pa.int64()))
            yield from table.append_column("n_removed", pa.array(removed_counts, pa.int64())).combine_chunks().to_batches()


def cut_repeats(docs: DataFrame, window: int = 35, text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts.

    All rows and columns stay; ``n_words`` and ``n_removed`` tell the words
    before and those removed, and replace columns of these names.  The white
    space between kept words stays.  Null texts stay null and have no words.
    Rows that repeat a text of ``window`` words or more lose all of it.
    """
    docs = docs.drop("n_words", "n_removed").withColumn(text_column, F.col(text_column).cast("string"))
    chunks = docs.mapInArrow(lambda x: _chunks(x, text_column, window), "chunk long, docs binary, slots array<long>")
    chunks = written(chunks, "chunks")
    slots = chunks.select(F.posexplode("slots").alias("slot", "n")).groupBy("slot").agg(F.sum("n").alias("n"))
    routes = _routes({x["slot"]: x["n"] for x in slots.collect()})

    sent = chunks.select("chunk", "docs").mapInArrow(
        lambda x: _sent(x, text_column, window, routes), "part long, chunk long, hashes binary"
    )
    found = sent.groupBy("part").applyInArrow(_repeated, "part long, chunk long, bits binary")
    found = written(found, "repeated").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias("found"))
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return chunks.join(found, "chunk", "left").select("docs", "found").mapInArrow(
        lambda x: _cut(x, text_column, window, routes), schema
    )
