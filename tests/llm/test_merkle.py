"""The Merkle manifest against a plain tree built from lists of made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pickwise.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def grow(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, proof in enumerate(proofs):
            run = at[k] // fanout * fanout
            proof.append([x for i, x in enumerate(nodes[run : run + fanout], run) if i != at[k]])
            at[k] //= fanout
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> dict:
    trees: dict = {}
    for row in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, leaf(*x))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    grown = {x: grow([leaf(*row) for row in trees[x]], fanout) for x in langs}
    root, upper = grow([grown[x][0] for x in langs], fanout)
    out = {}
    for lang, above in zip(langs, upper):
        for row, proof in zip(trees[lang], grown[lang][1]):
            siblings = "".join(x for level in [*proof, *above] for x in level)
            out[leaf(*row)] = (row[0], grown[lang][0], root, h(siblings))
    return out


def made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(k * 3, f"s{k % 3}", rng.choice(["en", "en", "en", "de", "é", "z"]), k, f"text é {k}") for k in range(n)]
    return rows + [(1, None, None, None, None), (2, "", None, 0, ""), (None, "s", "en", 1, "no id"), (4, "s", "alone", 1, "x" * 100_000)]


@pytest.mark.parametrize("n, fanout", [(0, 2), (61, 2), (61, 3), (40, 5)])
def test_every_proof_equals_that_of_a_plain_tree(spark, n, fanout):
    rows = made_up(n) + [(9, "same id", "en", 1, "a"), (9, "same id", "en", 2, "b")]
    docs = spark.createDataFrame([(*x, "clash", "clash") for x in rows], SCHEMA).repartition(4)
    digest = merkle.row_digest(*(F.col(x) for x in ("doc_id", "source", "lang", "n_chars", "text")))
    found = merkle.build_manifest(docs, "lang", "doc_id", digest, fanout)
    folded = merkle.fold_proof(F.col("leaf"), F.col("slots"), F.col("proof")).alias("folded")
    got = found.select("id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof"), folded).collect()
    assert {x.leaf: (x.id, x.subroot, x.root, x.proof) for x in got} == expected(rows, fanout)
    assert len(got) == len(rows) and all(x.folded == x.root for x in got)


def test_tampered_documents_are_noticed(spark, tmp_path):
    rows = made_up(50)
    spark.createDataFrame([x + (None, None) for x in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.dataset_manifest(spark, str(tmp_path)).collect()
    want = expected(rows, 2)
    assert {x.leaf: (x.doc_id, x.subroot, x.root, x.proof_sha256) for x in got} == want
    stated = {x[0] for x in rows if x[3] is not None}
    for x in got:
        tampered = x.doc_id in stated and x.doc_id is not None and crc32(str(x.doc_id).encode()) % 7 == 0
        assert x.verified == (x.folded_root == x.root) == (not tampered)


def test_an_empty_table_has_no_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.build_manifest(docs, "lang", "doc_id", merkle.row_digest(F.col("text"))).count() == 0
