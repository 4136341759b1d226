"""Web pages as WARC records in a content-addressed archive.

The archive is two Parquet tables: ``payloads`` has each distinct payload once
under its SHA-256, and ``records`` has the exact WARC header of every page with
the key of its payload.  Of pages with equal payloads of ``REVISIT_BYTES`` or
more, the one with the largest id is the response and the others revisit it.

Reading joins the two and gives back the original records.  The digests are
taken anew from the stored bytes, and a payload that no longer fits its key
ends the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import new_folder

REVISIT_BYTES = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(captured: str) -> Column:
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    length = F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))
    refers = F.concat(
        F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(f">\r\nWARC-Profile: {_REVISIT_PROFILE}\r\n")
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page,
        F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.lit("\r\n"), F.coalesce(refers, F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "), length, F.lit("\r\n\r\n"),
    )


def write_archive(pages: DataFrame, captured: str, folder: str | None = None) -> str:
    """Archive ``pages (page_id, url, html)``, captured at the time ``captured``; the archive's folder.

    A null ``html`` is an empty payload.  A page without an id revisits the
    payload's response if there is one, and is a response otherwise.  Rows that
    repeat an id are archived one by one.  By default the folder is a new one under
    the session's work folder.
    """
    folder = folder or new_folder(pages.sparkSession, "archive")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("sha256", F.sha2("payload", 256))

    payloads = pages.groupBy("sha256").agg(F.any_value("payload").alias("payload"), F.max("page_id").alias("latest"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    latest = pages.sparkSession.read.parquet(f"{folder}/payloads").select("sha256", "latest")
    pages = pages.select("page_id", "url", "sha256", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    revisits = (F.col("size") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("latest"))
    records = pages.join(latest, "sha256").withColumn("refers_to", F.when(revisits, F.col("latest")))
    records = records.select("sha256", _header(captured).alias("header"))
    records.write.option("compression", "zstd").parquet(f"{folder}/records")
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, from their headers and stored payloads.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload`` (the full one, also of a revisit) and ``record``,
    the bytes of the WARC record.  Columns that aren't used cost nothing.
    """

    def field(name: str, pattern: str = "[^\r]*") -> Column:
        return F.nullif(F.regexp_extract("header", f"\r\n{name}: ({pattern})", 1), F.lit(""))

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", f"\r\n{name}: <urn:page:([-0-9]*)>", 1), F.lit("")).cast("long")

    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("sha256")
    digest = F.when(intact, F.sha1("payload")).otherwise(F.raise_error(F.lit("a stored payload has changed")))
    payloads = payloads.select(
        "sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest")
    )
    records = spark.read.parquet(f"{folder}/records").join(payloads, "sha256")
    revisit = field("WARC-Type") == "revisit"
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"),
    )
