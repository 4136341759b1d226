"""The corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(1)

    def text(n: int) -> str:
        return " ".join("".join(rng.choices("abdeinorst", k=rng.randrange(2, 9))) for _ in range(n))

    clean = {k: text(120) for k in range(1, 40)}
    item, passage = text(25) + ".", text(60)
    rows = list(clean.items())
    rows += [(100, clean[5]), (101, clean[6] + " more"), (102, f"{text(80)} {item} {text(50)}"), (103, None), (104, "123 !?")]
    rows += [(200 + k, f"{text(70)}\n{passage}\n{text(70)}") for k in range(3)] + [(7, clean[7])]
    docs = [(k, x, "en", "s", len(x or "")) for k, x in rows]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, left, str(tmp_path)), name)
        assert left.dtypes == docs.dtypes
        seen[name] = sorted(x.doc_id for x in left.collect())
    everything = sorted(k for k, _ in rows)
    known = [k for k in everything if k not in (103, 104)]
    single = sorted({*clean, 102, 200, 201, 202})
    assert seen == {
        "language": known,
        "near_duplicates": single,
        "repeated_passages": single,
        "benchmark": [k for k in single if k != 102],
    }
    texts = {x.doc_id: x for x in left.collect()}
    assert all(texts[k].text == x for k, x in clean.items())
    assert all(passage[:40] not in texts[k].text and texts[k].n_chars == len(texts[k].text) for k in (200, 201, 202))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in packed.collect()} == set(texts)


def test_clean_texts_of_a_script_without_spaces_are_kept(spark):
    rng = random.Random(2)
    letters = [chr(0x4E00 + k) for k in range(3000)]
    weights = [1 / k for k in range(1, 3001)]
    docs = [(k, "".join(rng.choices(letters, weights, k=600)), "zh") for k in range(400)]
    docs += [(1000 + k, " ".join("".join(rng.choices("abdeinorst", k=5)) for _ in range(100)), "en") for k in range(50)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 450
