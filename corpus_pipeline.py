"""Turn a table of raw documents into packed training sequences.

Stages in order: keep documents in a known language, keep one of each group of
near-duplicates, cut out passages that repeat across documents, drop documents
that contain benchmark items, and pack the rest into sequences of tokens.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage starts.  All but the last return the columns of
``docs``.  ``folder`` holds the other tables, here ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import decontaminate, language, near_dup, packing, repeats
from pickwise.llm.queries import tokenizer_file
from pickwise.llm.tables import written

# Below this share of known n-grams a text is in none of the learned languages.
MIN_LANGUAGE_SCORE = 0.2
# The limit is lower for a language whose own texts score low: this part of their median.
MIN_PART_OF_USUAL = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are null, have no letter, or are in none of the labelled languages.

    Without any labelled text there is nothing to judge by, and all rows stay.
    """
    model = language.train_languages(docs)
    if not model.languages:
        return docs
    usual = language.usual_scores(docs, model)
    least = {x: min(MIN_LANGUAGE_SCORE, MIN_PART_OF_USUAL * usual.get(x, 0)) for x in model.languages}
    return language.keep_languages(docs, model, least)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and equal rows of it once."""
    groups = near_dup.near_duplicates(docs)
    dropped = written(groups.where("not kept").select("doc_id").distinct(), "dropped")
    repeated = written(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere; ``n_chars`` follows the text."""
    cut = repeats.cut_repeats(docs, window=35)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = written(decontaminate.find_benchmark_items(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document piece with its token ids and its place in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024, cached_pieces=300_000)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
