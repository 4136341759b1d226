"""Language identification with bit-sliced Bloom filters of character n-grams.

A language is the set of the n-grams that make up at least ``MIN_SHARE`` of its
training text, so its size is bounded however much text there is.  All sets
share one table: slot i holds a bit mask of the languages whose Bloom filter
has bit i set, with one 64-bit number for each 64 languages.  The masks in an n-gram's slots, combined with AND, are all the
languages that contain it.

For each text the n-grams found are counted by language, the counts are
corrected for the filters' false positives, and the highest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import written

N = 4
MIN_SHARE = 1 / 20_000
SLOTS = 1 << 18
UNKNOWN = "und"
# From here on scripts have thousands of letters, and two of them say as much as ``N`` of others.
_MANY_LETTERS = np.uint64(0x2E80)
_CHUNK = 1 << 20
_GRAMS_AT_ONCE = 2_000_000
_SLOT_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The n-grams of a text in lower case as numbers, a chunk at a time.

    Runs of other characters than letters count as one space.  A text without
    letters has no n-grams.  One that ends in a Chinese, Japanese or Korean letter
    has two letters only, since longer ones hardly ever come again.
    """
    text = text or ""
    for start in range(0, len(text), _CHUNK):
        data = text[start : start + _CHUNK + N].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(data, "<u4")
        codes = np.where(_is_letter()[codes], codes, np.uint32(32))
        if not (codes != 32).any():
            continue
        codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint64)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        grams = np.zeros(max(1, len(codes) - N + 1), np.uint64)
        for k in range(min(N, len(codes))):
            grams = (grams << np.uint64(16)) ^ codes[k : k + len(grams)]
        last = codes[len(codes) - len(grams) :]
        yield np.where(last >= _MANY_LETTERS, grams & np.uint64(0xFFFFFFFF), grams)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams * x) >> np.uint64(46)).astype(np.int64) for x in _SLOT_FACTORS]


@dataclass
class LanguageModel:
    """Languages, their bit masks (a row for each 64 languages) by slot, and each filter's share of false positives."""

    languages: list[str]
    masks: np.ndarray
    errors: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """The text's language and the share of its n-grams that the language contains."""
        count, hits = 0, np.zeros(len(self.languages))
        for grams in ngrams(text):
            first, second = _slots(grams)
            for row, masks in enumerate(self.masks):
                masks = masks[first] & masks[second]
                own = hits[64 * row : 64 * (row + 1)]
                own += [np.count_nonzero(masks & np.uint64(1 << k)) for k in range(len(own))]
            count += len(grams)
        if not count or not self.languages:
            return UNKNOWN, 0.0
        shares = (hits / count - self.errors) / (1 - self.errors)
        best = int(np.argmax(shares))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` with the n-grams of a task's texts by language, folded every few million."""
    waiting: dict[str, list[np.ndarray]] = {}
    size = 0

    def folded() -> Iterator[pa.RecordBatch]:
        for lang, grams in waiting.items():
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            columns = [pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for grams in ngrams(text.as_py()):
                waiting.setdefault(lang, []).append(grams)
                size += len(grams)
                if size > _GRAMS_AT_ONCE:
                    yield from folded()
                    size = 0
    yield from folded()


def labelled_texts(texts: DataFrame) -> DataFrame:
    """``lang, text`` of those rows that have both."""
    return texts.where("lang is not null and text is not null").select("lang", "text")


def train_languages(texts: DataFrame) -> LanguageModel:
    """Learn every language of ``texts (text, lang)`` that has a text with letters, from all its texts."""
    counts = labelled_texts(texts).mapInArrow(_counted, "lang string, gram long, n long")
    counts = written(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.max("n").alias("most"))
    # the most frequent n-gram always counts, so that no language is left without any
    frequent = counts.join(F.broadcast(totals), "lang").where((F.col("n") >= F.col("total") * MIN_SHARE) | (F.col("n") == F.col("most")))
    found = frequent.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toArrow()
    grams = dict(zip(found.column("lang").to_pylist(), found.column("grams")))

    languages = sorted(grams)
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    errors = np.empty(len(languages))
    for k, lang in enumerate(languages):
        bit, row = np.uint64(1 << k % 64), masks[k // 64]
        for slots in _slots(grams[lang].values.to_numpy().view(np.uint64)):
            row[slots] |= bit
        errors[k] = (np.count_nonzero(row & bit) / SLOTS) ** len(_SLOT_FACTORS)
    return LanguageModel(languages, masks, errors)


def usual_scores(texts: DataFrame, model: LanguageModel) -> dict[str, float]:
    """For each language the median score of those ``texts (lang, text)`` that are found to be in it, as labelled."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_pylist()
            found = [model.classify(x.as_py()) for x in batch.column(1)]
            right = [x for x, label in zip(found, labels) if x[0] == label]
            columns = [pa.array([x[k] for x in right], kind) for k, kind in enumerate((pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "score"])

    found = labelled_texts(texts).mapInArrow(scores, "lang string, score double")
    return {x["lang"]: x["score"] for x in found.groupBy("lang").agg(F.percentile_approx("score", 0.5).alias("score")).collect()}


def keep_languages(docs: DataFrame, model: LanguageModel, least: dict[str, float], text_column: str = "text") -> DataFrame:
    """Those rows of ``docs`` whose text reaches the score that ``least`` gives for its language."""
    at = docs.columns.index(text_column)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (model.classify(x.as_py()) for x in batch.column(at))
            yield batch.filter(pa.array([lang in least and score >= least[lang] for lang, score in found], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def identify_languages(texts: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (0 to 1) of each text; ``und`` and 0 for one that is null or has no letter."""

    @F.arrow_udf("lang string, score double")
    def classify(column: pa.Array) -> pa.Array:
        found = [model.classify(x.as_py()) for x in column]
        languages, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return classify(texts.cast("string"))
