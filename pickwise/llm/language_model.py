"""Log-probabilities of whole texts under a small neural language model.

The model is log-bilinear: the two words before a place, by their vectors, predict
the vector of the next one.  The ``WORDS`` most frequent words are classes of their
own; all others share ``ENDINGS`` classes by their last two bytes, and inside a class
a word's share is that of its count.  So every word has a probability, and those of
all words, together with one unseen word for each class, sum up to one.

Training uses noise-contrastive estimation: the model learns to tell the words of
the texts from random ones.  Trainers work through the training texts side by side
and their models are averaged after each round, so training grows with the texts.
Every place of every training text is learned once.

Scores need the sum over all classes for every pair of preceding classes.  As the
model adds up what the two words say, these sums are one matrix product:
``sum(exp(near + far)) = exp(near) @ exp(far).T``.

Word counts cover all training texts.  Words that make up at least ``FREQUENT_SHARE``
of the tokens, which bounds their number, are looked up inside the tasks; the counts
of the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import list_column, written
from pickwise.llm.words import mix, split_words

WORDS, ENDINGS, SIZE = 1536, 512, 24
FREQUENT_SHARE = 1 / 4_000_000
ROUNDS, RATES = 2, (0.1, 0.03)
TOKENS_PER_TRAINER = 4_000_000
BATCH, NOISE = 2048, 128
_WORDS_AT_ONCE, _BYTES_AT_ONCE = 400_000, 64 << 20  # kept by a task before it starts anew


def read_tokens(text: str | None) -> list[bytes]:
    """The lower-cased words and the end, an empty word."""
    return [*split_words(text, lower=True), b""]


def identify(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending class of each word."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    endings = np.frombuffer(b"".join([x[-2:].rjust(2) for x in words]), "<u2").astype(np.uint64)
    return hashes, (mix(endings) % np.uint64(ENDINGS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, ending, n`` for the words of a task; a word comes again if the task met too many to keep."""
    counts, size = Counter(), 0

    def folded() -> pa.RecordBatch:
        words, endings = identify(list(counts))
        columns = [pa.array(words.view(np.int64)), pa.array(endings), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(read_tokens(text))
            size += len(text or "")
            if len(counts) > _WORDS_AT_ONCE or size > _BYTES_AT_ONCE:
                yield folded()
                counts, size = Counter(), 0
    if counts:
        yield folded()


@dataclass
class Vocabulary:
    """Frequent words in the order of their hashes, their counts and classes, and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray  # -1 for a word that shares a class
    n_tokens: int
    n_words: int
    weights: np.ndarray  # of each class: the counts of its words, half of one added for each and for an unseen one
    n_own: int  # classes of a single word; the others follow

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is 0 for words that are not frequent."""
        if not len(self.words):
            return endings, np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        own = np.where(known, self.classes[at], -1)
        return np.where(own >= 0, own, endings + self.n_own), np.where(known, self.counts[at], 0)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, ending, n`` for every distinct word of ``texts (text)``, by the word's hash."""
    counts = texts.select("text").mapInArrow(_counted, "word long, ending long, n long")
    return written(counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "words")


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= n_tokens * FREQUENT_SHARE).toArrow()
    words, endings, n = (frequent.column(x).to_numpy() for x in ("word", "ending", "n"))
    order = np.argsort(words.view(np.uint64))
    words, endings, n = words.view(np.uint64)[order], endings[order], n[order]
    classes = np.full(len(words), -1)
    own = np.lexsort((words, -n))[:WORDS]
    classes[own] = np.arange(len(own))
    shared = np.full(ENDINGS, 0.5)
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("weight")).collect():  # at most ENDINGS rows
        shared[row["ending"]] += row["weight"]
    shared -= np.bincount(endings[own], n[own] + 0.5, ENDINGS)
    return Vocabulary(words, n, classes, n_tokens, n_words, np.concatenate([n[own] + 0.5, shared]), len(own))


_ENCODED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, all_logs double, shared_logs double, "
    "classes binary, rare array<long>, times array<int>"
)


class _MetWords(dict):
    """Numbers for the words that a task meets, and by these what the vocabulary says of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.columns = vocabulary, []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def look_up(self) -> list[np.ndarray]:
        """Hash, class, whether frequent, and the logarithm of the count, for all words and for those that share a class."""
        new = list(islice(self, len(self.columns[0]) if self.columns else 0, None))
        if new:
            words, endings = identify(new)
            own, counts = self.vocabulary.look_up(words, endings)
            logs = np.log10(counts + 0.5) * (counts > 0)
            found = [words, own.astype("<u2"), counts > 0, logs, logs * (own >= self.vocabulary.n_own)]
            self.columns = [np.concatenate(x) for x in zip(self.columns, found)] if self.columns else found
        return self.columns


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Each text's classes, the sums over its frequent words, and its other words with their occurrences."""
    row = TaskContext.get().partitionId() << 40
    names = [x.split()[0] for x in _ENCODED.split(", ")]
    met, size = _MetWords(vocabulary), 0
    for batch in batches:
        if len(met) > _WORDS_AT_ONCE or size > _BYTES_AT_ONCE:
            met, size = _MetWords(vocabulary), 0
        size += batch.nbytes
        texts = []
        for text in batch.column(2):
            tokens = read_tokens(text.as_py())
            texts.append(np.fromiter(map(met.__getitem__, tokens), np.int32, len(tokens)))
        numbers, sums, classes, rare, times = [], [], [], [], []
        if texts:
            words, own, frequent, logs, shared = met.look_up()
        for tokens in texts:
            known = frequent[tokens]
            numbers.append((len(tokens), np.count_nonzero(known)))
            sums.append((logs[tokens].sum(), shared[tokens].sum()))
            classes.append(own[tokens].tobytes())
            for column, values in zip((rare, times), np.unique(words[tokens[~known]], return_counts=True)):
                column.append(values)
        n_tokens, n_known = np.array(numbers, np.int64).reshape(-1, 2).T
        all_logs, shared_logs = np.array(sums, np.float64).reshape(-1, 2).T
        columns = [pa.array(np.arange(row, row + batch.num_rows)), batch.column(0), batch.column(1)]
        columns += map(pa.array, (n_tokens, n_known, all_logs, shared_logs))
        columns += [pa.array(classes, pa.binary()), list_column([x.view(np.int64) for x in rare], pa.int64()), list_column(times, pa.int32())]
        row += batch.num_rows
        yield pa.RecordBatch.from_arrays(columns, names)


def _with_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens, of the words one and two places before, and where the texts start.

    Every text closes with the end, which also stands before its first word.
    """
    parts = [np.frombuffer(x.as_buffer(), "<u2") for x in texts]
    tokens = np.concatenate(parts).astype(np.int64)
    starts = np.cumsum([0, *map(len, parts[:-1])])
    near, far = np.roll(tokens, 1), np.roll(tokens, 2)
    far[starts] = tokens[-1]
    return tokens, near, far, starts


class LogBilinearModel:
    """Vectors of the near and the far word and of the predicted one, and a bias, for each class."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.n_classes = len(values) // (3 * SIZE + 1)
        self.near, self.far, self.next = values[: -self.n_classes].reshape(3, self.n_classes, SIZE)
        self.bias = values[-self.n_classes :]

    @classmethod
    def untrained(cls, shares: np.ndarray) -> LogBilinearModel:
        """A model that predicts every class by its share, whatever comes before."""
        vectors = np.random.default_rng(7).normal(0, 0.1, 3 * SIZE * len(shares))
        return cls(np.concatenate([vectors, np.log(shares)]).astype(np.float32))

    def train(self, texts: pa.Array, shares: np.ndarray, rate: float, totals: np.ndarray, rng: np.random.Generator) -> int:
        """Learn from all places of ``texts`` in steps that shrink with ``totals``, the squares so far."""
        tokens, near, far, _ = _with_contexts(texts)
        places = rng.permutation(len(tokens))
        expected, sums = np.log(NOISE * shares).astype(np.float32), np.cumsum(shares)
        for start in range(0, len(places), BATCH):
            at = places[start : start + BATCH]
            self._step(tokens[at], near[at], far[at], np.searchsorted(sums, rng.random(NOISE) * sums[-1]), expected, rate, totals)
        return len(places)

    def _step(self, words, near, far, noise, expected, rate, totals) -> None:
        context = self.near[near] + self.far[far]
        real = np.einsum("ij,ij->i", context, self.next[words]) + self.bias[words] - expected[words]
        real = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        # in place, as the memory for each new array of this size costs more than the arithmetic
        drawn = context @ self.next[noise].T
        drawn += self.bias[noise]
        drawn -= expected[noise]
        np.clip(np.negative(drawn, out=drawn), -30, 30, out=drawn)
        np.exp(drawn, out=drawn)
        drawn += 1
        np.divide(-1, drawn, out=drawn)
        to_context = real[:, None] * self.next[words] + drawn @ self.next[noise]
        shown = np.concatenate([words, noise])
        to_next = np.concatenate([real[:, None] * context, drawn.T @ context])
        slopes = [self._summed(near, to_context), self._summed(far, to_context), self._summed(shown, to_next)]
        slopes.append(np.bincount(shown, np.concatenate([real, drawn.sum(axis=0)]), self.n_classes))
        slope = np.concatenate(slopes).astype(np.float32)
        totals += slope * slope
        slope *= rate
        slope /= np.sqrt(totals)
        self.values += slope

    def _summed(self, classes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        at = classes[:, None] * SIZE + np.arange(SIZE)
        return np.bincount(at.ravel(), vectors.ravel(), self.n_classes * SIZE)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the near and the far class add to each next one, and the logarithm of the sum for both."""
        near, far = self.near @ self.next.T + self.bias, self.far @ self.next.T
        top, other = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        sums = np.exp(near - top) @ np.exp(far - other).T
        return near, far, np.log(np.maximum(sums, np.float32(1e-37))) + top + other.T


def _train(batches: Iterator[pa.RecordBatch], values: np.ndarray, shares: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    """A trainer's model, each value times the number of places learned, and at the end that number."""
    model, learned = LogBilinearModel(values.copy()), 0
    totals = np.full(len(values), 0.1, np.float32)
    rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
    for batch in batches:
        if batch.num_rows:
            learned += model.train(batch.column(0), shares, RATES[turn], totals, rng)
    if learned:
        found = np.append(model.values.astype(np.float64) * learned, learned)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["at", "value"])


def train_model(encoded: DataFrame, vocabulary: Vocabulary) -> LogBilinearModel:
    """Learn from all of ``encoded (row, classes)``; each text has its turn in one of the rounds."""
    shares = vocabulary.weights / vocabulary.weights.sum()
    model = LogBilinearModel.untrained(shares)
    trainers = max(1, vocabulary.n_tokens // TOKENS_PER_TRAINER)
    for turn in range(ROUNDS):
        texts = encoded.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("classes").repartition(trainers)
        trained = texts.mapInArrow(lambda x, values=model.values, turn=turn: _train(x, values, shares, turn), "at long, value double")
        sums = trained.groupBy("at").agg(F.sum("value").alias("value")).toArrow()  # a row for each value of the model
        if sums.num_rows:
            found = np.empty(sums.num_rows)
            found[sums.column("at").to_numpy()] = sums.column("value").to_numpy()
            model = LogBilinearModel((found[:-1] / found[-1]).astype(np.float32))
    return model


def _score(batches: Iterator[pa.RecordBatch], values: np.ndarray, weights: np.ndarray, n_own: int) -> Iterator[pa.RecordBatch]:
    near_table = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if near_table is None:
            near_table, far_table, sums = LogBilinearModel(values).tables()
            inside = np.log(weights) * (np.arange(len(weights)) >= n_own)
        tokens, near, far, starts = _with_contexts(batch.column("classes"))
        logs = near_table[near, tokens].astype(np.float64) + far_table[far, tokens] - sums[near, far] - inside[tokens]
        found = pa.array(np.add.reduceat(logs, starts) / np.log(10))
        yield batch.drop_columns(["classes"]).append_column("class_logs", found)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from those that are not ``held_out``.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the lower-cased words and one end; known ones occur in a
    training text.  ``base_score`` takes each word by its count alone, ``score``
    is the model's.  A null or wordless text is its end alone.  Rows that repeat
    an id are scored each.  Where ``held_out`` is null the text is learned from.
    Without any training text all classes are equally likely.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).cast("string").alias("text"),
    )
    counts = count_words(texts.where("not held_out"))
    vocabulary = learn_vocabulary(counts)
    encoded = written(texts.mapInArrow(lambda x: _encode(x, vocabulary), _ENCODED), "encoded")
    model = train_model(encoded.where("not held_out"), vocabulary)

    columns = ["row", "doc_id", "held_out", "n_tokens", "n_known", "all_logs", "shared_logs"]
    schema = ", ".join([*_ENCODED.split(", ")[: len(columns)], "class_logs double"])
    values, weights, n_own = model.values, vocabulary.weights, vocabulary.n_own
    scored = encoded.select(*columns, "classes").mapInArrow(lambda x: _score(x, values, weights, n_own), schema)

    rare = encoded.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), "times")).alias("word", "times"))
    rare = rare.join(counts.select("word", "n"), "word", "left").groupBy("row")
    rare = rare.agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
    )
    found = written(scored, "scored").join(written(rare, "rare"), "row", "left")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    every = float(np.log10(vocabulary.n_tokens + 0.5 * (vocabulary.n_words + 1)))
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("all_logs") + rare_logs - F.col("n_tokens") * every).alias("base_score"),
        (F.col("class_logs") + F.col("shared_logs") + rare_logs).alias("score"),
    )
