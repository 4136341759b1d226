"""Vectors, links, urls and web pages against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pickwise.llm import queries, url_rules, vector_graph, web_archive
from pickwise.llm.components import components
from pickwise.llm.tables import release_tables, written


def grouped(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id reachable from each id, by following all pairs until nothing changes."""
    group = {x: x for pair in pairs for x in pair}
    while True:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    pairs = [*zip(chain, chain[1:]), *((5, k) for k in range(100, 200)), (7, 8), (8, 9), (9, 7), (7, 8)]
    pairs += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    pairs = [x for x in pairs if x[0] != x[1]]
    links = spark.createDataFrame([*pairs, (1, 1), (None, 3), (None, None)], "a long, b long")
    assert {x.id: x.component_id for x in components(links).collect()} == grouped(pairs)


@pytest.mark.parametrize("shard, limit", [(1000, 8000), (40, 60)])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, shard, limit):
    monkeypatch.setattr(vector_graph, "SHARD", shard)
    monkeypatch.setattr(vector_graph, "SHARD_LIMIT", limit)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16))
    near = rng.normal(size=16) + rng.normal(size=(150, 16)) * 0.15
    rows = [(k, x.tolist(), k % 3) for k, x in enumerate([*vectors, *near])]
    rows += [(1000 + k, rows[5][1], rows[5][2]) for k in range(20)] + [(2000, [2 * x for x in rows[5][1]], rows[5][2])]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), *[1.0] * 15], rows[5][1][:8]]
    rows += [(3000 + k, x, 2) for k, x in enumerate(odd)] + [(4000, rows[5][1], None), (4001, [1e-300] * 16, 0), (4002, [1e300] * 16, 0)]
    usable = [x for x in rows if x[2] is not None and x[0] not in range(3000, 3007)]
    units = np.array([np.array(x[1]) / np.abs(x[1]).max() for x in usable])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([x[2] for x in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    counts = {x[0]: int(n) for x, n in zip(usable, linked.sum(axis=1))}
    groups = grouped([(usable[a][0], usable[b][0]) for a, b in zip(*np.nonzero(linked))])
    expected = {x[0]: (counts.get(x[0], 0), groups.get(x[0], x[0])) for x in rows}
    found = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == expected
    assert len(found) == len(rows) and all(x.kept == (x.vec_id == x.component_id) for x in found)


@pytest.mark.parametrize("noise", [0.028, 0.04])
def test_links_of_a_large_group_of_near_copies(spark, monkeypatch, noise):
    monkeypatch.setattr(vector_graph, "SHARD", 20)
    rng = np.random.default_rng(2)
    base = rng.normal(size=64)
    near = base / np.linalg.norm(base) + rng.normal(size=(1500, 64)) * noise
    vectors = np.concatenate([near, rng.normal(size=(500, 64))])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(k, x.tolist(), 0) for k, x in enumerate(vectors)]
    found = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {x.vec_id: x.n_links for x in found} == dict(enumerate(((units @ units.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_the_overlap_grows_until_linked_vectors_share_a_shard():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(400, 64))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    shards = vector_graph._shards(centres, 0.93)
    sample = rng.normal(size=(200, 64))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    near = sample + rng.normal(size=sample.shape) * 0.04
    near /= np.linalg.norm(near, axis=1)[:, None]
    linked = (near * sample).sum(axis=1) >= 0.93

    def apart(own: vector_graph.Shards) -> int:
        return int((linked & ~((own.ranks(near) <= own.overlap) & (own.ranks(sample) <= own.overlap)).any(axis=1)).sum())

    batch = pa.RecordBatch.from_pydict({"label": [0] * len(near), "vector": near.tolist()})
    [found] = vector_graph._overlaps([batch], {(0, 64): shards}, {(0, 64): sample}, 0.93)
    assert apart(shards) > 0
    assert apart(shards.widened(found.column("overlap")[0].as_py())) == 0


def test_the_search_finds_what_is_in_range():
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(60, 24)), 10, axis=0) + rng.normal(size=(600, 24)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    lists = vector_graph.fill_up(vector_graph.pruned_neighbours(vectors))
    found = vector_graph.range_search(vectors, lists, np.arange(600), 0.93)
    exact = vectors @ vectors.T >= 0.93
    assert not (found & ~exact).any()
    assert found.sum() >= 0.99 * exact.sum()


def test_no_vectors(spark):
    assert vector_graph.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "b.net/e": "allow"}


def judge(url: str | None) -> tuple[str, str, str | None, str]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [rest.index(x) for x in "/?#" if x in rest]
    host, rest = (rest[: min(ends)], rest[min(ends) :]) if ends else (rest, "")
    host = "".join(x.lower() if x.isascii() else x for x in host)
    path = rest.split("?")[0].split("#")[0]
    fits = []
    for rule in RULES:
        own_host, own_path = rule.split("/", 1)
        if (host == own_host or host.endswith(f".{own_host}")) and path.startswith(f"/{own_path}"):
            fits.append(rule)
    rule = min(fits, key=lambda x: (-len(x), x), default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_urls_are_judged_by_the_longest_rule(spark):
    rng = random.Random(6)
    urls = [None, "", "no scheme", "://", "http://", "x://COM", "http://com/", "http://Éxample.COM/en/?a#b", "a://b://com/en/"]
    urls += ["http://com?/x", "http://.com/", "http://com./", "http://excom/", "http://a.b.net/es/", "http://b.net/e\n/?", "http://" + "a." * 3000 + "com/"]
    hosts = ["com", "net", "example", "www", "b", "org", "EN"]
    urls += [
        f"http://{'.'.join(rng.choices(hosts, k=rng.randrange(1, 5)))}/{rng.choice(['en/', 'es/', 'e', '', 'en'])}{rng.choice(['', '?q=/en/', '#x', 'y/z'])}"
        for _ in range(500)
    ]
    pages = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judge_urls(pages, RULES).collect()
    assert {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in rows} == {k: judge(x) for k, x in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0
    assert {x.verdict for x in url_rules.judge_urls(pages, {}, default="block").collect()} == {"block"}


def test_a_cascade_is_exact_where_single_filters_err():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, (20_000, 2)).astype(np.uint64)
    listed, others = keys[:3000], keys[3000:]
    cascade = url_rules.FilterCascade(listed, 0.4, lambda first: others[first.holds(others)])
    assert url_rules.BloomFilter(listed, 0.4, 0).holds(others).any()
    assert cascade.holds(listed).all() and not cascade.holds(others).any()


def test_archived_pages_come_back(spark):
    long, short = "ß" * 500, "é" * 499
    rows = [(k, f"http://a/{k}", long) for k in (4, 9, 2)] + [(k, "http://b/", short) for k in (5, 6)]
    rows += [(7, None, None), (8, "http://x/\r\nWARC-Type: revisit", ""), (None, "http://c/", long), (10, "http://d/", "<p>\r\n\r\n" * 200)]
    pages = spark.createDataFrame([(*x, "more") for x in rows], "page_id long, url string, html string, record string")
    found = web_archive.read_archive(spark, web_archive.write_archive(pages, captured="2026-01-01T00:00:00Z")).collect()
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers_to = 9 if html == long and page_id != 9 else None
        expected[page_id, payload, hashlib.sha1(payload).hexdigest(), len(payload), refers_to] += 1
    assert Counter((x.page_id, bytes(x.payload), x.payload_digest, x.payload_bytes, x.refers_to) for x in found) == expected
    for x in found:
        header, body = bytes(x.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert fields[b"WARC-Type"].decode() == x.record_type == ("revisit" if x.refers_to else "response")
        assert body[:-4] == (b"" if x.refers_to else bytes(x.payload)) and int(fields[b"Content-Length"]) == len(body) - 4


def test_the_job_rebuilds_every_record(spark, tmp_path):
    long = "<p>ß</p>" * 200
    rows = [(1, "http://a/", long), (2, "http://b/", long), (3, None, None), (4, "http://d/", "short"), (4, "http://e/", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        revisit = page_id == 1
        more = "WARC-Refers-To: <urn:page:2>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        header = (
            f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\n"
            f"WARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Target-URI: {url or ''}\r\n"
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\n{more if revisit else ''}"
            f"Content-Type: text/html\r\nContent-Length: {0 if revisit else len(payload)}\r\n\r\n"
        )
        record = header.encode() + (b"" if revisit else payload) + b"\r\n\r\n"
        expected[page_id, len(payload), 2 if revisit else None, hashlib.sha256(record).hexdigest()] += 1
    assert Counter((x.page_id, x.payload_bytes, x.refers_to, x.record_sha256) for x in found) == expected
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{tmp_path}/none").count() == 0


def test_a_changed_payload_ends_the_job(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "text")], "page_id long, url string, html string")
    folder = web_archive.write_archive(pages, captured="2026-01-01T00:00:00Z", folder=str(tmp_path / "archive"))
    spark.read.parquet(f"{folder}/payloads").selectExpr("sha256", "cast('other' as binary) payload", "latest").write.parquet(f"{tmp_path}/damaged/payloads")
    spark.read.parquet(f"{folder}/records").write.parquet(f"{tmp_path}/damaged/records")
    with pytest.raises(Exception, match="a stored payload has changed"):
        web_archive.read_archive(spark, f"{tmp_path}/damaged").select("payload_digest").collect()


def test_work_tables_are_released(spark):
    table = written(spark.range(3).toDF("id"), "small")
    path = table.inputFiles()[0]
    release_tables(spark)
    with pytest.raises(Exception, match="(?i)not.*exist|not.*found"):
        spark.read.parquet(path).count()
