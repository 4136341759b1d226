"""Lists for users without recommendations, against plain Python over the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from pickwise import jobs
from pickwise.plans.store import CellStore


@pytest.mark.parametrize("source", ["odd", "sf0.001"])
def test_empty_lists_are_filled_by_segment(spark, data_dir, tmp_path, source):
    folder, path = os.path.join(data_dir, source), str(tmp_path / "store")
    found = jobs.fill_empty_lists(spark, folder, store_path=path).collect()

    def lists(cells):
        return {x.row_key: x.value for x in cells.collect() if (x.family, x.qualifier) == ("recommendation", "product")}

    published = lists(jobs.publish_recommendations(spark, folder))
    ids = {x.user_key: x.user_id for x in jobs.decode_user_lookup(spark, folder).collect()}
    cells = spark.read.parquet(f"{folder}/user_lookup_cells.parquet").where("family = 'profile' and qualifier = 'segment'")
    segments = {x.row_key: x.value or "" for x in sorted(cells.collect(), key=lambda x: x.ts)}
    keys = defaultdict(set)
    for x in jobs.eligible_items(spark, folder).collect():
        keys[x.item_id].add(x.item_key)
    users = defaultdict(set)
    for key, user_id in ids.items():
        users[user_id].add(segments.get(key, ""))
    likes = defaultdict(lambda: defaultdict(set))
    for x in spark.read.parquet(f"{folder}/ratings.parquet").collect():
        if x.rating is not None and 4 <= x.rating <= 5 and x.item_id in keys:
            for segment in users.get(x.user_id, ()):
                likes[segment][x.item_id].add(x.user_id)

    expected, texts = set(), dict(published)
    for key in ids:
        if published.get(key):
            continue
        counts = likes[segments.get(key, "")]
        best = sorted(counts, key=lambda item: (-len(counts[item]), item))[:3]
        expected |= {(key, rank, item, min(keys[item]), len(counts[item])) for rank, item in enumerate(best, 1)}
        if best:
            texts[key] = "".join(f"{min(keys[item])};{len(counts[item])}.0;" for item in best)
    assert expected and len(found) == len(expected) and {tuple(x) for x in found} == expected
    assert lists(CellStore(spark, path).current()) == texts
