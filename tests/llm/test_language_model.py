"""The language model on made-up texts: counts by hand, normalised probabilities, held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pickwise.llm import language_model, queries

SCHEMA = "doc_id long, text string, row string, n_tokens string, score string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Two languages that never mix, and odd rows."""
    rng, rows = random.Random(8), []
    for k in range(600):
        known = [f"{'ab'[k % 2]}{x}" for x in range(60)]
        rows.append((k, " ".join(rng.choices(known, k=rng.randrange(5, 120)))))
    rows += [(700, None), (701, ""), (702, "A1 a1\tÉ"), (703, "new " * 20_000), (704, "never met"), (5, rows[5][1]), (None, "a1 a2")]
    return rows


@pytest.mark.parametrize("share", [1 / 4_000_000, 1 / 100])
def test_scores_of_all_texts(spark, rows, monkeypatch, tmp_path, share):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
    table = spark.createDataFrame([(*x, "a", "b", "c") for x in rows], SCHEMA).repartition(3)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_probabilities(spark, str(tmp_path)).collect()

    def tokens(text):
        return [*((text or "").encode().lower().split()), b""]

    def is_out(doc_id):
        return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(x for doc_id, text in rows if not is_out(doc_id) for x in tokens(text))
    every = counts.total() + 0.5 * (len(counts) + 1)
    want = sorted(
        (str(doc_id), is_out(doc_id), len(tokens(text)), sum(counts[x] > 0 for x in tokens(text)), counts.total(),
         round(sum(math.log10((counts[x] + 0.5) / every) for x in tokens(text)), 4))
        for doc_id, text in rows
    )
    got = sorted((str(x.doc_id), x.held_out, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 4)) for x in found)
    assert got == want
    # a word tells which language the next one is in, which is worth up to log10(2) a token
    normal = [x for x in found if x.held_out and x.doc_id < 600]
    gain = sum(x.score - x.base_score for x in normal) / sum(x.n_tokens for x in normal)
    assert len(normal) > 80 and gain > 0.1
    assert all(x.score < 0 for x in found)


def test_probabilities_of_all_words_sum_up_to_one(spark, rows, monkeypatch):
    monkeypatch.setattr(language_model, "WORDS", 20)
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = language_model.learn_vocabulary(language_model.count_words(texts))
    assert vocabulary.n_own == 20 and math.isclose(vocabulary.weights.sum(), vocabulary.n_tokens + (vocabulary.n_words + language_model.ENDINGS) / 2)
    model = language_model.LogBilinearModel.untrained(vocabulary.weights / vocabulary.weights.sum())
    model.values += np.random.default_rng(1).normal(0, 0.3, len(model.values)).astype(np.float32)
    near, far, sums = model.tables()
    for a, b in [(0, 0), (3, 19), (400, 7)]:
        assert math.isclose(np.exp(near[a] + far[b] - sums[a, b]).sum(), 1, rel_tol=1e-4)


def test_every_place_of_a_text_is_learned():
    texts = pa.array([np.arange(n, dtype="<u2").tobytes() for n in (1, 30, 5000)])
    shares = np.full(5000, 1 / 5000)
    model = language_model.LogBilinearModel.untrained(shares)
    before, totals = model.next.copy(), np.full(len(model.values), 0.1, np.float32)
    assert model.train(texts, shares, 0.1, totals, np.random.default_rng(3)) == 5031
    assert (model.next != before).any(axis=1).all()


def test_without_training_texts_and_without_texts(spark, rows):
    texts = spark.createDataFrame(rows[:3], "doc_id long, text string")
    found = language_model.score_texts(texts, F.lit(True)).collect()
    assert len(found) == 3 and all(x.n_known == x.train_tokens == x.base_score == 0 and x.score < 0 for x in found)
    assert language_model.score_texts(texts.limit(0), F.lit(False)).count() == 0


def test_a_task_looks_each_word_up_once(spark, rows, monkeypatch):
    vocabulary = language_model.learn_vocabulary(language_model.count_words(spark.createDataFrame(rows, "doc_id long, text string")))
    asked, look_up = [], language_model.Vocabulary.look_up
    monkeypatch.setattr(language_model.Vocabulary, "look_up", lambda self, words, endings: asked.extend(words) or look_up(self, words, endings))
    monkeypatch.setattr(language_model.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = [x[1] for x in rows]
    columns = [pa.array(range(len(texts))), pa.array([False] * len(texts)), pa.array(texts, pa.string())]
    batch = pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "text"])
    first, second = language_model._encode(iter([batch, batch]), vocabulary)
    assert first.column("classes").equals(second.column("classes"))
    assert len(asked) == len(set(asked)) == len({x for text in texts for x in [*(text or "").encode().lower().split(), b""]})


def test_counts_of_tasks_that_start_anew(spark, rows, monkeypatch):
    monkeypatch.setattr(language_model, "_WORDS_AT_ONCE", 20)
    batch = pa.RecordBatch.from_arrays([pa.array([x[1] for x in rows], pa.string())], ["text"])
    found = Counter()
    for part in language_model._counted(iter([batch])):
        found.update(dict(zip(part.column("word").to_pylist(), part.column("n").to_pylist())))
    want = Counter(x for _, text in rows for x in [*(text or "").encode().lower().split(), b""])
    assert sorted(found.values()) == sorted(want.values())
