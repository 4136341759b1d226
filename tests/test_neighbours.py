"""Similar items against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from pickwise.operators.neighbours import similar_items


def test_similar_items_equal_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(60, 4))
    vectors[10:25] = vectors[9]  # more equal vectors than a list holds
    vectors[30] = 0
    vectors[31] = vectors[32] * 2.0**600  # a power of two, so that both tie exactly
    vectors[33] = -vectors[34]
    items = spark.createDataFrame(list(enumerate(vectors.tolist())), "id bigint, features array<double>")
    got = {}
    for row in similar_items(items, 4, 5).orderBy("item_id", "rank").collect():
        got.setdefault(row.item_id, []).append((row.similar_item_id, row.similarity))

    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    taking_part = [k for k in range(60) if k != 30]
    assert sorted(got) == taking_part
    for k in taking_part:
        cosines = {
            other: float(scaled[k] @ scaled[other] / np.linalg.norm(scaled[k]) / np.linalg.norm(scaled[other]))
            for other in taking_part if other != k
        }
        want = sorted(cosines, key=lambda x: (-round(cosines[x], 12), x))[:5]
        assert [x for x, _ in got[k]] == want
        assert np.allclose([y for _, y in got[k]], [cosines[x] for x in want], atol=1e-12)
        assert all(-1 <= y <= 1 for _, y in got[k])


def test_one_item_has_no_neighbours(spark):
    items = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, features array<double>")
    assert similar_items(items, 2, 5).count() == 0
