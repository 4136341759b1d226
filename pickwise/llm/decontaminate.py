"""Find documents that contain items of a benchmark.

Every passage of every document is a query to a BM25 index of the items.  An
item's score is the share of the highest score that any passage can reach for
it, so one threshold serves short and long items.

Passages overlap so far that each item lies whole in one of them.  The index
keeps, for each block of items, the highest score that a term adds to any item
of the block.  If these sum up to less than the threshold for a passage, the
block is skipped; within the others all items at or above it are retrieved.

A retrieved item counts if the passage has ``MIN_OVERLAP`` of the word runs of
its question and of its answer.  The answer is the item's last sentence; an item
of one sentence is both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
MIN_SCORE, MIN_OVERLAP = 0.7, 0.6
RUN_WORDS = 3
BLOCK_ITEMS = 4
INDEX_ITEMS = 20_000
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _PUNCTUATION, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_PUNCTUATION)
)


def terms(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case and without ASCII punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def _runs(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def _overlap(part: list[bytes], passage: list[bytes]) -> float:
    """The share of a part's word runs that the passage has; a short part is one run."""
    n = min(RUN_WORDS, len(part))
    runs = _runs(part, n)
    return len(runs & _runs(passage, n)) / len(runs)


class BenchmarkFigures:
    """What an item's scores depend on besides the item; taken from the whole benchmark."""

    def __init__(self, texts: list[str | None]):
        self.items, words, self.longest, self.holding = len(texts), 0, 1, Counter()
        for text in texts:
            item = terms(text)
            words += len(item)
            self.longest = max(self.longest, len(item))
            self.holding.update(set(item))
        self.mean = words / max(1, self.items)

    def scores(self, item: list[bytes]) -> dict[bytes, float]:
        """What each term of ``item`` adds to its score; 1 in all."""
        scores = {}
        for x, n in Counter(item).items():
            rarity = np.log(1 + (self.items - self.holding[x] + 0.5) / (self.holding[x] + 0.5))
            scores[x] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(item) / self.mean))
        best = sum(scores.values())
        return {x: score / best for x, score in scores.items()}


class BenchmarkIndex:
    """A BM25 index of items with the highest addition of each term in each block of items."""

    def __init__(self, items: list[tuple[int, str]], figures: BenchmarkFigures):
        self.ids = [item_id for item_id, _ in items]
        self.longest = figures.longest
        self.blocks = len(items) // BLOCK_ITEMS + 1
        self.parts = []
        self.terms: dict[bytes, int] = {}
        postings: list[list[tuple[int, float]]] = []
        for k, (_, text) in enumerate(items):
            sentences = _SENTENCE_END.split((text or "").strip())
            question, answer = " ".join(sentences[:-1]) or sentences[-1], sentences[-1]
            self.parts.append([terms(x) or terms(text) for x in (question, answer)])
            for x, score in figures.scores(terms(text)).items():
                term = self.terms.setdefault(x, len(postings))
                if term == len(postings):
                    postings.append([])
                postings[term].append((k, score))
        self.postings = [np.array(x, np.float64) for x in postings]
        self.block_max = [self._highest(x) for x in self.postings]

    @staticmethod
    def _highest(postings: np.ndarray) -> np.ndarray:
        """Each block with an item of the term, and the term's highest addition there."""
        blocks, firsts = np.unique(postings[:, 0] // BLOCK_ITEMS, return_index=True)
        return np.column_stack([blocks, np.maximum.reduceat(postings[:, 1], firsts)])

    def _bound(self, known: list[int]) -> np.ndarray:
        """The most that these terms add to any item of each block."""
        if not known:
            return np.zeros(self.blocks)
        highest = np.concatenate([self.block_max[x] for x in set(known)])
        return np.bincount(highest[:, 0].astype(np.int64), highest[:, 1], self.blocks)

    def search(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """``item_id, score, question_overlap, answer_overlap`` for each item that ``text`` contains."""
        words, found = terms(text), {}
        if not words or not self.terms:
            return []
        # a passage is two steps long; the last step takes the rest of the text
        steps = [*range(0, max(1, len(words) - self.longest), self.longest), len(words)]
        later, new = np.zeros(self.blocks), []
        for at in reversed(range(len(steps) - 1)):
            known, new = new, [self.terms[x] for x in words[steps[at] : steps[at + 1]] if x in self.terms]
            bound, later = later, self._bound(new)
            likely = np.flatnonzero(bound + later >= MIN_SCORE - 1e-6)
            if not len(likely):
                continue
            passage = words[steps[at] : steps[min(at + 2, len(steps) - 1)]]
            own = np.concatenate([self.postings[x] for x in {*known, *new}])
            own = own[np.isin(own[:, 0] // BLOCK_ITEMS, likely)]
            items, places = np.unique(own[:, 0].astype(np.int64), return_inverse=True)
            for item, score in zip(items.tolist(), np.bincount(places, own[:, 1]).tolist()):
                if score >= MIN_SCORE:
                    question, answer = (_overlap(x, passage) for x in self.parts[item])
                    if min(question, answer) >= MIN_OVERLAP:
                        found[item] = max(found.get(item, (0, 0, 0)), (score, question, answer))
        return [(self.ids[item], *x) for item, x in sorted(found.items())]


_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*((x.split()[0], pa.int64() if "long" in x else pa.float64()) for x in _FOUND.split(", ")))
    for batch in batches:
        rows = [(doc_id, *x) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)) for x in index.search(text)]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row for each benchmark item that a document contains.

    Columns: ``doc_id, item_id, score, question_overlap, answer_overlap``, from
    the passage with the highest score.  Null and wordless texts and items match
    nothing; repeated documents and items are found once for each row.

    A benchmark is a test set that people have written, so it fits the driver.
    A task gets ``INDEX_ITEMS`` items at a time; larger benchmarks take one pass
    over the documents for each such part.  Scores don't depend on the parts.
    """
    items = [tuple(x) for x in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()]
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    figures, found = BenchmarkFigures([text for _, text in items]), None
    for start in range(0, max(1, len(items)), INDEX_ITEMS):
        index = BenchmarkIndex(items[start : start + INDEX_ITEMS], figures)
        part = texts.mapInArrow(lambda x, index=index: _search(x, index), _FOUND)
        found = part if found is None else found.unionByName(part)
    return found
