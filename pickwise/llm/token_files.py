"""Token ids of whole documents in bit-packed files with random access.

Every id takes the fewest bits that hold the tokenizer's vocabulary.  A file
holds, in little-endian order:

* blocks of ``BLOCK`` ids each, packed bit by bit from the lowest (the last
  block may be shorter);
* the byte offset of each block (unsigned 64-bit);
* the documents' ids (signed 64-bit; the lowest value stands for null);
* where each document starts in the file's ids, and where the last one ends
  (unsigned 64-bit);
* bits of an id, number of ids, number of documents, offset of the block
  offsets (unsigned 64-bit each), and the mark ``TOKPACK1``.

Files follow each other in ascending order of the documents' ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import new_folder, written
from pickwise.llm.tokens import TextEncoder

BLOCK = 1 << 16
MARK = b"TOKPACK1"
_NO_ID = -(1 << 63)
_READ_AT_ONCE = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, the lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_bits`` has stored in ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(np.pad(each, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents to one file, holding no more than a block and the index in memory."""

    def __init__(self, path: str, bits: int):
        system, name = fs.FileSystem.from_uri(path)
        self._file, self._bits = system.open_output_stream(name), bits
        self._waiting, self._size = [], 0
        self._offsets, self._doc_ids, self._starts = [], [], [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self._starts.append(self._starts[-1] + len(ids))
        self._waiting.append(ids)
        self._size += len(ids)
        if self._size >= BLOCK:
            self._write_blocks(self._size // BLOCK * BLOCK)

    def _write_blocks(self, size: int) -> None:
        ids = np.concatenate(self._waiting)
        for start in range(0, size, BLOCK):
            self._offsets.append(self._file.tell())
            self._file.write(pack_bits(ids[start : min(start + BLOCK, size)], self._bits))
        self._waiting, self._size = [ids[size:]], len(ids) - size

    def close(self) -> tuple[int, int]:
        """Finish the file; the numbers of its documents and ids."""
        if self._size:
            self._write_blocks(self._size)
        index, counts = self._file.tell(), (len(self._doc_ids), self._starts[-1])
        for values, kind in ((self._offsets, "<u8"), (self._doc_ids, "<i8"), (self._starts, "<u8")):
            self._file.write(np.array(values, kind).tobytes())
        self._file.write(np.array([self._bits, counts[1], counts[0], index], "<u8").tobytes() + MARK)
        self._file.close()
        return counts


class TokenFile:
    """Random access to the documents and ids of one file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        end = self._file.size() - 40
        tail = self._file.read_at(40, end)
        if tail[32:] != MARK:
            raise ValueError(f"{path} is not a finished token file")
        self._bits, self.n_ids, n_docs, index = np.frombuffer(tail[:32], "<u8").tolist()
        blocks, data = -(-self.n_ids // BLOCK), self._file.read_at(end - index, index)
        self._offsets = [*np.frombuffer(data, "<u8", blocks).tolist(), index]
        self.doc_ids = [None if x == _NO_ID else x for x in np.frombuffer(data, "<i8", n_docs, 8 * blocks).tolist()]
        self.starts = np.frombuffer(data, "<u8", n_docs + 1, 8 * (blocks + n_docs)).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The file's ids from ``start`` to before ``stop``, reading only their blocks."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        data = self._file.read_at(self._offsets[last] - self._offsets[first], self._offsets[first])
        count = min(last * BLOCK, self.n_ids) - first * BLOCK
        return unpack_bits(data, self._bits, count)[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``doc_id``, start and ids of each document in order."""
        at = 0
        while at < len(self.doc_ids):
            stop = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + _READ_AT_ONCE, "right")) - 1)
            ids, base = self.ids(self.starts[at], self.starts[stop]), self.starts[at]
            for k in range(at, stop):
                yield self.doc_ids[k], int(self.starts[k]), ids[self.starts[k] - base : self.starts[k + 1] - base]
            at = stop


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, task, writer = TextEncoder.load(tokenizer), TaskContext.get(), None
    bits = max(encoder.vocabulary - 1, end_id, 1).bit_length()
    # an attempt that fails leaves a file that no table names
    path = f"{folder}/{task.partitionId():07d}-{task.taskAttemptId()}.tokens"
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            writer = writer or TokenFileWriter(path, bits)
            rows = batch.slice(at, 1000)
            for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
    if writer:
        docs, ids = writer.close()
        row = {"part": [task.partitionId()], "path": [path], "n_docs": [docs], "n_ids": [ids]}
        yield pa.RecordBatch.from_pydict(row, pa.schema({"part": pa.int32(), "path": pa.string(), "n_docs": pa.int64(), "n_ids": pa.int64()}))


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode every document to files in ``folder``; a row for each file.

    Columns: ``part, path, n_docs, n_ids, start`` (ids in the files before).
    Each document is closed with ``end_id``; null texts are empty ones.
    Documents without an id come first, and rows that repeat an id in the order
    of their texts.  ``folder`` must be one that all executors share; by
    default it is a new one under the session's work folder.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    if "://" not in folder:
        folder = "file://" + folder
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = texts.mapInArrow(
        lambda x: _write(x, folder, tokenizer, end_id), "part int, path string, n_docs long, n_ids long"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return written(written(files, "files").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), "files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})
    for batch in batches:
        for row in batch.to_pylist():
            found = [(d, row["start"] + s, len(ids), crc32(ids)) for d, s, ids in TokenFile(row["path"]).documents()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), schema.types)], schema=schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files of ``write_token_files``.

    ``start`` counts the ids of all documents before, across files.
    """
    count = max(1, files.count())
    return files.repartition(count, "part").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
