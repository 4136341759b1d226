"""Ready-made jobs over an input folder with the production settings.

Each function takes a session and the folder of the Parquet tables
``documents``, ``embeddings``, ``pages`` and ``benchmark``, and runs its
operator over the whole table.  Tokenizer files are taken from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import decontaminate, language, language_model, lexical_search, licences, merkle, near_dup, packing, repeats, token_files, url_rules, vector_graph, web_archive

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word runs overlap by 85 % or more."""
    return near_dup.near_duplicates(_read(spark, folder, "documents"), percent=85)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the bit-packed token files, read back from them."""
    docs = _read(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), 1))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's url with the allow or block rule that decides it."""
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's WARC record, rebuilt from a content-addressed archive, with its SHA-256."""
    archive = web_archive.write_archive(_read(spark, folder, "pages"), captured="2026-01-01T00:00:00Z")
    records = web_archive.read_archive(spark, archive)
    digest = F.sha2("record", 256).alias("record_sha256")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", digest)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document piece's place in training sequences of 1,024 tokens."""
    docs = _read(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, keep_ids=False).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = language.train_languages(docs.where("not held_out"))
    found = language.identify_languages(F.col("text"), model)
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    docs = repeats.cut_repeats(_read(spark, folder, "documents").select("doc_id", "text"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains an item of the benchmark, with the item."""
    return decontaminate.find_benchmark_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes, and the sentences that tell so."""
    found = licences.find_licences(F.col("text")).alias("found")
    return _read(spark, folder, "documents").select("doc_id", found).select("doc_id", "found.licences", "found.sentences")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return vector_graph.link_vectors(_read(spark, folder, "embeddings"), least=0.93)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle tree, and whether a tampered copy of it is noticed.

    The copy has one character more on record where 7 divides the checksum of its id.
    """
    docs = _read(spark, folder, "documents")
    before, after = [F.col("doc_id"), F.col("source"), F.col("lang")], F.col("text")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(tampered, merkle.row_digest(*before, F.col("n_chars") + 1, after))
    digest = merkle.row_digest(*before, F.col("n_chars"), after)
    rows = merkle.build_manifest(docs, "lang", "doc_id", digest, keep=changed)
    rows = rows.withColumn("folded_root", merkle.fold_proof(F.coalesce("kept", "leaf"), F.col("slots"), F.col("proof")))
    proof = merkle.proof_digest(F.col("proof")).alias("proof_sha256")
    return rows.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each item of the benchmark."""
    return lexical_search.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-probability, learned from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_texts(_read(spark, folder, "documents"), held_out)
