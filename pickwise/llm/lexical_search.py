"""The best documents for each of many search texts, by rare shared terms.

A document's score is the sum of the impacts of the terms that it shares with the
search text.  Impacts are whole numbers: they grow with a term's rarity in the
collection and its occurrences in the document, and fall with the document's length.

Documents are searched in shards.  A shard sorts the postings of every term by
impact and reads them from the highest down, for all terms of a search text alike
and without ever looking up a single document (the NRA method).  After each step
every document has a lower bound, the impacts read so far, and an upper bound,
which adds the next unread impact of each term not yet met.  Documents whose upper
bound falls below the k-th lower bound are out, and the reading ends once the
bounds of all others have met.  The shards' best documents are then ranked
together, so no group of documents is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.tables import list_column, written

ITEMS_AT_ONCE = 5000
SHARD_POSTINGS = 4_000_000
STEPS = 8
_NO_ID = -(1 << 63)
_IMPACT_BITS = 36
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_TERM_BYTES = {*b"0123456789", *_LETTERS, *_LETTERS.upper(), *range(0x80, 0x100)}
_PLAIN = bytes(x if x in _TERM_BYTES else 32 for x in range(256)).translate(bytes.maketrans(_LETTERS.upper(), _LETTERS))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


_POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def _find_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms and, of those in ``vocabulary``, which it has how often."""
    for batch in batches:
        sizes, found, counts = [], [], []
        for text in batch.column(1):
            own = terms(text.as_py())
            sizes.append(len(own))
            known = [x for x in map(vocabulary.get, own) if x is not None]
            for column, values in zip((found, counts), np.unique(np.array(known, np.int32), return_counts=True)):
                column.append(values)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), *(list_column(x, pa.int32()) for x in (found, counts))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])


def _count_documents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term occurs."""
    holding = np.zeros(size, np.int64)
    for batch in batches:
        holding += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
    met = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(holding[met])], ["term", "n"])


@dataclass
class Collection:
    """What scores need to know of all documents: how many have terms, all their terms, each term's weight."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def impacts(self, found: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document with ``lengths`` terms."""
        length = 10 + 90 * lengths * self.n_docs // max(1, self.n_terms)
        return self.weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


class Shard:
    """Some documents' postings, by term and from the highest impact down."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, found: np.ndarray, impacts: np.ndarray, n_terms: int):
        useful = impacts > 0
        docs, found, impacts = docs[useful], found[useful], impacts[useful]
        order = np.argsort((found.astype(np.int64) << _IMPACT_BITS) - impacts, kind="stable")
        self.doc_ids, self.docs = doc_ids, docs[order]
        self.impacts = np.append(impacts[order], 0)
        # a step reads down to half the impact of the step before, the last one to the end
        halvings = np.frexp(impacts.max(initial=1) / impacts)[1] - 1
        steps = np.bincount(found.astype(np.int64) * STEPS + np.minimum(halvings, STEPS - 1), minlength=n_terms * STEPS)
        ends = np.cumsum(steps).reshape(n_terms, STEPS)
        self.cuts = np.column_stack([np.append(0, ends[:-1, -1]), ends])

    def best(self, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for the terms ``wanted``."""
        size, open_docs = len(self.doc_ids), None
        docs, slots, impacts = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        lower = np.zeros(size)
        for step in range(STEPS):
            start, stop, end = (self.cuts[wanted, x] for x in (step, step + 1, STEPS))
            counts = stop - start
            at = np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)
            read, terms_read = self.docs[at], np.repeat(np.arange(len(wanted)), counts)
            if open_docs is not None:
                still = open_docs[read]
                at, read, terms_read, known = at[still], read[still], terms_read[still], open_docs[docs]
                docs, slots, impacts = docs[known], slots[known], impacts[known]
            docs, slots = np.concatenate([docs, read]), np.concatenate([slots, terms_read])
            impacts = np.concatenate([impacts, self.impacts[at]])
            unread = np.where(stop < end, self.impacts[stop], 0)
            lower = np.bincount(docs, impacts, size)
            upper = lower + unread.sum() - np.bincount(docs, unread[slots], size)
            least = np.partition(lower, size - k)[size - k] if size > k else 0
            still = upper >= max(least, 1)
            open_docs = still if open_docs is None else still & open_docs
            if not unread.any() or (upper[open_docs] == lower[open_docs]).all():
                break
        left = np.flatnonzero(open_docs & (lower > 0))
        left = left[np.lexsort((self.doc_ids[left], -lower[left]))[:k]]
        return self.doc_ids[left], lower[left].astype(np.int64)


_RANKED = "item int, doc_id long, score long"


def _search(
    batches: Iterator[pa.RecordBatch], items: list[np.ndarray], collection: Collection, k: int
) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def ranked() -> pa.RecordBatch:
        ids, lengths, found, counts, docs = map(np.concatenate, zip(*waiting))
        docs += np.repeat(np.cumsum([0, *(len(x[0]) for x in waiting[:-1])]), [len(x[4]) for x in waiting])
        shard = Shard(ids, docs, found, collection.impacts(found, counts, lengths[docs]), len(collection.weights))
        best = [shard.best(x, k) for x in items]
        doc_ids, scores = map(np.concatenate, zip(*best))
        item = np.repeat(np.arange(len(items), dtype=np.int32), [len(x) for x, _ in best])
        return pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(scores)], ["item", "doc_id", "score"]
        )

    for batch in batches:
        found, counts = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
        ids = batch.column(0).fill_null(_NO_ID).to_numpy()
        waiting.append((ids, batch.column(1).to_numpy(), found.flatten().to_numpy(), counts, docs))
        size += len(counts)
        if size > SHARD_POSTINGS:
            yield ranked()
            waiting, size = [], 0
    if waiting and items:
        yield ranked()


def _search_block(texts: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    """``item_id, doc_id, score`` with at most ``k`` documents of each shard for each item."""
    wanted: dict[int | None, set[bytes]] = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    vocabulary = {x: k for k, x in enumerate(sorted(set().union(*wanted.values())))}
    postings = written(texts.mapInArrow(lambda x: _find_terms(x, vocabulary), _POSTINGS), "postings")

    size = len(vocabulary)
    totals = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = postings.select("terms").mapInArrow(lambda x: _count_documents(x, size), "term long, n long")
    holding = holding.groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # a row for each term of the items
    rarity = np.zeros(size, np.int64)
    rarity[holding.column("term").to_numpy()] = holding.column("n").to_numpy()
    weights = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * rarity + 1))).astype(np.int64)
    collection = Collection(*totals, weights)

    ids = list(wanted)
    numbers = [np.array(sorted(vocabulary[x] for x in wanted[item_id]), np.int64) for item_id in ids]
    found = postings.mapInArrow(lambda x: _search(x, numbers, collection, k), _RANKED)
    names = texts.sparkSession.createDataFrame(list(enumerate(ids)), "item int, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each of ``items (item_id, text)``.

    Equal scores rank by ascending document id (null first).  Documents that share
    nothing with an item, or only terms of no weight, are not ranked for it; null
    and wordless texts are never found and find nothing.  Rows that repeat an
    item's id are one item with all their terms; rows that repeat a document are
    ranked each.  Items are taken ``ITEMS_AT_ONCE`` at a time, with one pass over
    the documents for each such block; scores don't depend on the blocks.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks, found = max(1, -(-items.count() // ITEMS_AT_ONCE)), None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _search_block(texts, [tuple(x) for x in own], k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
