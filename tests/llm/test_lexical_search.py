"""Ranked search against scores of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pickwise.llm import lexical_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {x: x + 32 for x in range(65, 91)}
DOCS = "doc_id long, text string, item_id string, score string, rank string"


def split(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def every_score(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(x) for _, x in counts), sum(x.total() for _, x in counts)
    holding = Counter(x for _, count in counts for x in count)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(split(text))
    out = []
    for item_id, own in wanted.items():
        found = []
        for doc_id, count in counts:
            score = 0
            for x in own & set(count):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[x] + 1)))
                length = 10 + 90 * count.total() * n_docs // n_terms
                score += weight * (10**9 * count[x] // (1000 * count[x] + 8 * length))
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, rank, x[3], -x[0]) for rank, x in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def collection() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    known = [f"w{k}" for k in range(300)]
    weights = [1 / k for k in range(1, 301)]
    docs = [(k, " ".join(rng.choices(known, weights, k=rng.randrange(1, 80)))) for k in range(400)]
    docs += [(1000 + k, docs[k % 3][1]) for k in range(30)] + [(5, docs[5][1]), (None, docs[7][1])]
    docs += [(600, None), (601, ""), (602, "?! --"), (603, "W1,w2;É-w3 é"), (604, "w1 " * 50_000)]
    items = [(k, " ".join(rng.choices(known, k=rng.randrange(1, 40)))) for k in range(25)]
    items += [(30, docs[1][1]), (31, None), (32, "..."), (33, "nowhere"), (34, "é É"), (30, "w200"), (None, "w9 w8")]
    return docs, items


@pytest.mark.parametrize("k, postings, block", [(10, 4_000_000, 5000), (3, 50, 7), (1000, 4_000_000, 5000)])
def test_ranks_equal_those_of_all_scores(spark, collection, monkeypatch, k, postings, block):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", block)
    docs, items = collection
    table = spark.createDataFrame([(*x, "a", "b", "c") for x in docs], DOCS).repartition(3)
    found = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect()), key=repr) == every_score(docs, items, k)


def test_reading_ends_before_the_last_posting(collection):
    """Common terms come last, and only for documents that can still be among the best."""
    import numpy as np

    ids = np.arange(1000)
    docs, found = np.concatenate([ids[:20], ids]), np.repeat([0, 1], [20, 1000])
    impacts = np.concatenate([np.arange(2000, 1980, -1), np.full(1000, 3)])
    shard = lexical_search.Shard(ids, docs, found, impacts, 2)
    read = []

    class Noted(np.ndarray):
        def __getitem__(self, at):
            read.append(np.size(at))
            return np.asarray(self)[at]

    shard.impacts = shard.impacts.view(Noted)
    best, scores = shard.best(np.array([0, 1]), 5)
    assert best.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [2003, 2002, 2001, 2000, 1999]
    assert sum(read) < 100


def test_empty_tables_and_the_ready_made_job(spark, collection, tmp_path):
    docs, items = (spark.createDataFrame(x, f"{k} long, text string") for x, k in zip(collection, ("doc_id", "item_id")))
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.documents_for_benchmark_items(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == every_score(*collection, 10)
