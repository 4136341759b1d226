"""Document operators against brute force, exact round trips and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict
from math import log
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pickwise.llm import decontaminate, language, licences, near_dup, packing, repeats, token_files, tokens

SCHEMA = "doc_id long, text string, id string, n_words int, component_id string"


def words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [(k, " ".join(words(rng, rng.randrange(1, 120)))) for k in range(100, 180)]
    base, passage = words(rng, 150), words(rng, 40)
    for k in range(30):
        copy = list(base)
        for _ in range(k % 4):
            copy[rng.randrange(150)] = f"new{k}"
        rows.append((200 + k, " ".join(copy)))
    rows += [(300 + k, "\n".join([*words(rng, 20), *passage, "Ende\tß.", *words(rng, 9)])) for k in range(5)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, "é　x ÉÉ"), (None, "no id here"), (None, None)]
    rows += [(7, " ".join(base)), (7, " ".join(base)), (8, " ".join(words(rng, 30_000))), (9, "x" * 50_000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``texts`` with further columns, whose names clash with those of results."""
    return spark.createDataFrame([(k, x, "extra", 7, "extra") for k, x in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def encode(path: str, text: str | None, end: int) -> list[int]:
    own = Tokenizer.from_file(path)
    return [*own.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, percent):
    def shingles(text):
        own = [x.lower() for x in (text or "").encode().split()]
        n = min(5, len(own))
        return {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()

    sets = [(k, shingles(x)) for k, x in texts]
    group = {k: k for k, _ in sets if k is not None}
    for a, x in sets:
        for b, y in sets:
            if None not in (a, b) and x and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = Counter((k, len(x), group.get(k), k is None or group[k] == k) for k, x in sets)
    assert Counter(map(tuple, near_dup.near_duplicates(docs, percent=percent).collect())) == expected


def test_groups_that_the_first_documents_do_not_connect(spark):
    """A chain in which each text is like the next one only, and the lowest id is in the middle."""
    rng = random.Random(3)
    text, rows = words(rng, 300, 10_000), []
    for k in (5, 9, 4, 1, 8, 3, 7):
        text = [*text[12:], *words(rng, 12, 10_000)]
        rows.append((k, " ".join(text)))
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {x.component_id for x in found.collect()} == {1}


@pytest.mark.parametrize("group_windows", [100, 2_000_000])
def test_repeats_equal_a_count_of_all_windows(docs, texts, monkeypatch, group_windows):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", group_windows)
    split = [(x or "").encode().split() for _, x in texts]
    counts = Counter(tuple(x[i : i + 35]) for x in split for i in range(len(x) - 34))
    expected = Counter()
    for (doc_id, _), own in zip(texts, split):
        removed = {j for i in range(len(own) - 34) if counts[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, tuple(x for i, x in enumerate(own) if i not in removed), len(own), len(removed)] += 1
    found = repeats.cut_repeats(docs)
    assert set(found.columns) == {*docs.columns, "n_removed"}
    rows = found.collect()
    assert Counter((x.doc_id, tuple((x.text or "").encode().split()), x.n_words, x.n_removed) for x in rows) == expected
    assert {x.text for x in rows if not x.n_removed} <= {x for _, x in texts}


@pytest.mark.parametrize("cached", [4, 1_000_000])
def test_pieces_have_the_tokenizers_ids(tokenizer, cached):
    odd = ["a  b   c\n\n d\t e \x1c!!\x1c x", "  lead", "trail  ", "", "　x  y", "é Σ ΑΣ x’s don't 'S", "á ́b  ́"]
    odd += ["12 345\n\n\n6", "<|endoftext|> x", "end., a., .b ,", "Wort. Wort, wort", "   z"]
    found = tokens.TextEncoder(tokenizer).encode(odd)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encode(tokenizer, x, 0)[:-1] for x in odd]


def test_pieces_of_random_characters_have_the_tokenizers_ids(tokenizer):
    """Places where a text may be cut, next to characters that look like them in UTF-8."""
    odd = [*"abT,.'!-_<3  \n\t", "'s", *map(chr, (0xE9, 0xD7, 0xF7, 0x130, 0x301, 0x85, 0xA0, 0xA9, 0x2003, 0x2019, 0x3000, 0x6F22))]
    rng, own = random.Random(11), Tokenizer.from_file(tokenizer)
    texts = ["".join(rng.choices(odd, k=rng.randrange(14))) for _ in range(3000)]
    found = tokens.TextEncoder(tokenizer, cached_pieces=500).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_words_are_kept_once_whatever_punctuation_follows(tokenizer):
    encoder = tokens.TextEncoder(tokenizer)
    encoder.encode([" word word, word. word! caf\u00e9 caf\u00e9, caf\u00e9."])
    assert len(encoder._ids) == 5


def test_token_files_give_back_every_document(docs, texts, tokenizer):
    files = token_files.write_token_files(docs, tokenizer, end_id=1)
    expected, start = [], 0
    for doc_id, text in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "")):
        ids = encode(tokenizer, text, 1)
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = sorted(map(tuple, token_files.read_token_files(files).collect()), key=lambda x: x[1])
    assert found == expected


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_random_access_to_packed_ids(tmp_path, monkeypatch, bits):
    monkeypatch.setattr(token_files, "BLOCK", 16)
    ids = np.random.default_rng(1).integers(0, 1 << bits, 100, dtype=np.uint64).astype("<u4")
    writer = token_files.TokenFileWriter(f"file://{tmp_path}/ids", bits)
    for doc_id, (start, stop) in enumerate([(0, 3), (3, 3), (3, 70), (70, 100)]):
        writer.add(doc_id, ids[start:stop])
    assert writer.close() == (4, 100)
    file = token_files.TokenFile(f"file://{tmp_path}/ids")
    for start, stop in [(0, 100), (15, 17), (16, 32), (99, 100), (5, 5)]:
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert [(d, s, x.tolist()) for d, s, x in file.documents()][2] == (2, 3, ids[3:70].tolist())


def test_an_unfinished_token_file_is_refused(tmp_path):
    (tmp_path / "cut").write_bytes(b"0" * 100)
    with pytest.raises(ValueError, match="not a finished token file"):
        token_files.TokenFile(f"file://{tmp_path}/cut")


def test_packed_sequences_hold_every_token_once(docs, texts, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, end_id=2, capacity=64).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for x in rows:
        assert len(x.ids) == 4 * x.length and crc32(x.ids) == x.ids_crc32
        sequences[x.sequence_id].append((x.offset, x.length))
        whole[x.doc_id].append((x.piece, x.start, bytes(x.ids)))
        assert x.piece == 0 or x.length == 64
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert ends[-1] <= 64 and [s for s, _ in sorted(own)] == [0, *ends[:-1]]
    once = {k: x for k, x in texts if k not in (None, 7)}
    for doc_id, text in once.items():
        assert b"".join(x[2] for x in sorted(whole[doc_id])) == np.array(encode(tokenizer, text, 2), "<u4").tobytes()
    assert len(whole[7]) == 2 * len({x[0] for x in whole[7]})


def test_the_plan_equals_placing_pieces_one_by_one():
    rng = random.Random(2)
    for capacity in (7, 64, 100):
        lengths = sorted((min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(500)), reverse=True)
        rooms: list[int] = []
        for n in lengths:
            best = min((k for k, room in enumerate(rooms) if room >= n), key=lambda k: rooms[k], default=None)
            if best is None:
                best = len(rooms)
                rooms.append(capacity)
            rooms[best] -= n
        keys, ranks, firsts, each, offsets = packing.plan_sequences(Counter(lengths), capacity)
        filled = Counter()
        for n, count in Counter(lengths).items():
            for rank in range(count):
                at = np.searchsorted(keys, (n << 44) + rank, "right") - 1
                filled[firsts[at] + (rank - ranks[at]) // each[at]] += n
        assert sorted(filled.values()) == sorted(capacity - x for x in rooms)


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = "doc_id % 4 = 2"
    model = language.train_languages(docs.where(f"not {held_out}"))
    found = docs.where(held_out).where("lang is not null").select("lang", language.identify_languages(docs["text"], model).alias("f"))
    rows = found.collect()
    assert sum(x.lang == x.f.lang for x in rows) > 0.97 * len(rows)
    assert all(0 <= x.f.score <= 1 for x in rows)


def test_more_than_64_languages_are_learned(spark):
    rng = random.Random(3)
    rows = []
    for k in range(70):
        known = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)]
        rows += [(f"x{k}", " ".join(rng.choices(known, k=50))) for _ in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language.train_languages(docs)
    assert len(model.languages) == 70
    assert [model.classify(text)[0] for _, text in rows] == [lang for lang, _ in rows]


def test_every_labelled_text_is_learned(spark):
    known = ["".join(x) for x in itertools.islice(itertools.product("abcdefghijk", repeat=4), 6000)]
    model = language.train_languages(spark.createDataFrame([(x, "xx") for x in known], "text string, lang string"))
    assert min(model.classify(x)[1] for x in known) > 0.999


def test_texts_without_letters_have_no_language(spark, docs):
    model = language.train_languages(docs.selectExpr("text", "'xx' as lang"))
    rows = [(None,), ("",), ("12 ²½ !",), ("w1 w2",), ("é" * 3_000_000,)]
    texts = spark.createDataFrame(rows, "text string")
    found = [x.f.lang for x in texts.select(language.identify_languages(texts["text"], model).alias("f")).collect()]
    assert found == ["und", "und", "und", "xx", "xx"]


def test_benchmark_items_in_documents(spark):
    rng = random.Random(9)
    items = [(k, f"{' '.join(words(rng, 12 + k, 5000))}? {' '.join(words(rng, 1 + k % 4, 5000))}.") for k in range(40)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "...")], "item_id long, text string")
    rows = [(k, " ".join([*words(rng, 150, 5000), items[k][1].upper(), *words(rng, 37 * k, 5000)])) for k in range(40)]
    rows += [(100 + k, " ".join(words(rng, 400, 5000))) for k in range(40)]
    rows += [(200, items[3][1].split("?")[0]), (201, None), (202, ""), (203, items[5][1]), (203, items[5][1])]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    pairs = Counter((x.doc_id, x.item_id) for x in found.collect())
    assert pairs == Counter([*((k, k) for k in range(40)), (203, 5), (203, 5)])


@pytest.mark.parametrize("part", [7, 1000])
def test_benchmark_search_equals_scoring_every_passage(spark, monkeypatch, part):
    """Texts hold items with words left out, so that many lie near the limits."""
    rng = random.Random(10)
    items = [(k, f"{' '.join(words(rng, 5 + k % 20, 60))}. {' '.join(words(rng, 1 + k % 5, 60))}") for k in range(50)]
    texts = {}
    for k in range(150):
        left = [x for x in items[k % 50][1].split() if rng.random() > 0.02 * (k % 9)]
        texts[k] = " ".join([*words(rng, rng.randrange(90), 90), *left, *words(rng, rng.randrange(90), 90)])

    split = {item: decontaminate.terms(text) for item, text in items}
    holding = Counter(x for item in split.values() for x in set(item))
    mean, longest = sum(map(len, split.values())) / len(items), max(map(len, split.values()))

    def score(item: list[bytes], passage: list[bytes]) -> float:
        adds = {}
        for x in set(item):
            n, rarity = item.count(x), log(1 + (len(items) - holding[x] + 0.5) / (holding[x] + 0.5))
            adds[x] = rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))
        return sum(v for x, v in adds.items() if x in passage) / sum(adds.values())

    def overlap(text: str, passage: list[bytes]) -> float:
        part = decontaminate.terms(text)
        n = min(3, len(part))
        runs, others = ({tuple(x[i : i + n]) for i in range(len(x) - n + 1)} for x in (part, passage))
        return len(runs & others) / len(runs)

    expected = {}
    for doc, text in texts.items():
        text = decontaminate.terms(text)
        starts = range(0, max(1, len(text) - longest), longest)
        for at, start in enumerate(starts):
            passage = text[start : start + 2 * longest] if at + 2 < len(starts) else text[start:]
            for item, whole in items:
                found = score(split[item], passage)
                if found >= 0.7 and min(overlap(x, passage) for x in whole.split(". ")) >= 0.6:
                    expected[doc, item] = max(found, expected.get((doc, item), 0))

    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", part)
    rng.shuffle(items)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = decontaminate.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(expected) > 60 and {(x.doc_id, x.item_id): x.score for x in rows} == pytest.approx(expected)


def test_licences_from_sentences():
    bsd = [licences.SENTENCES[x] for x in ("bsd-intro", "bsd-source", "bsd-binary")]
    endorse = "Neither the name of Example Works nor the names of its contributors may be used to endorse or promote"
    endorse += " products\n derived from this software without specific prior written permission."
    cases = {
        None: [],
        "": [],
        "A licence is needed here.": [],
        "Prose ends. Released under the MIT License.": ["MIT"],
        "a line without full stop\nLicensed under the Apache License,\nVersion 2.0.\nmore": ["Apache-2.0"],
        ": ".join(bsd): ["BSD-2-Clause"],
        ". ".join([*bsd, endorse]): ["BSD-3-Clause"],
        ". ".join([bsd[2], bsd[1], bsd[0]]): [],
        "Licensed under CC BY-NC 4.0.\n\nReleased under the MIT License.": ["CC-BY-NC-4.0", "MIT"],
    }
    assert {x: licences.match_rules(licences.licence_sentences(x)) for x in cases} == cases


@pytest.mark.parametrize(
    "work, stop, name, comma, version, licence",
    [
        ("program", ":", "General Public License", ",", "3", "GPL-3.0-or-later"),
        ("program", ";", "General Public License", ";", "2", "GPL-2.0-or-later"),
        ("library", ";", "Library General Public License", ";", "2", "LGPL-2.0-or-later"),
        ("library", ";", "Lesser General Public License", ";", "2.1", "LGPL-2.1-or-later"),
        ("program", ":", "Lesser General Public License", ",", "3", "LGPL-3.0-or-later"),
        ("program", ":", "Affero General Public License", ",", "3", "AGPL-3.0-or-later"),
    ],
)
def test_gnu_notices_as_they_are_printed(work, stop, name, comma, version, licence):
    notice = f""" * This {work} is free software{stop} you can redistribute it and/or modify
 * it under the terms of the GNU {name} as published by
 * the Free Software Foundation{comma} either version {version} of the License, or
 * (at your option) any later version.
 *
 * This {work} is distributed in the hope that it will be useful,"""
    assert licences.match_rules(licences.licence_sentences(notice)) == [licence]
    assert licences.match_rules(licences.licence_sentences(" ".join(notice.replace(" * ", "").split("\n")))) == [licence]


def test_mozilla_and_apache_notices_as_they_are_printed():
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
    assert licences.match_rules(licences.licence_sentences(mozilla)) == ["MPL-2.0"]
    assert licences.licence_sentences(apache) == licences.RULES[0][1]


def test_every_known_sentence_has_a_clue_and_a_rule():
    named = {x for _, rule in licences.RULES for x in rule}
    assert named == set(licences.SENTENCES)
    sentences = {k: x.replace("<url>", "x").replace("<holder>", "x") for k, x in licences.SENTENCES.items()}
    lost = [k for k, x in sentences.items() if licences.licence_sentences(x) != [k]]
    assert lost == []


def test_empty_tables(spark, empty, tokenizer):
    assert near_dup.near_duplicates(empty).count() == 0
    assert repeats.cut_repeats(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer, 2).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer, 1)).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_items(empty, benchmark).count() == 0
    assert language.train_languages(empty.withColumn("lang", empty["id"])).languages == []
