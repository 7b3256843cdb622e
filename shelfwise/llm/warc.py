"""A content-addressed web archive: each payload stored once, exact record headers beside them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import corpus_table, cut
from shelfwise.sources.versioned import shared_dir

# Payloads of fewer bytes are always written as full responses.
REVISIT_BYTES = 0


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as bare upper-case base32, the form WARC digests take: five hexadecimal digits are four of base 32."""
    digits = [
        F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)
    ]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(page_id: Column, name: str) -> Column:
    return F.concat(F.lit(f"{name}: <urn:page:"), page_id.cast("string"), F.lit(">\r\n"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = REVISIT_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder``.

    The payload is the HTML in UTF-8, empty for null. ``folder/payloads`` holds
    each distinct payload once under its SHA-256 digest, ``folder/headers`` the
    exact header bytes of every record with that digest. Of equal payloads of at
    least ``least_bytes`` bytes the smallest ``page_id`` is the response and the
    others revisit it. Line breaks in a URL are percent-encoded; a null URL has no target header.
    A null ``page_id`` has no record id header; payloads of such pages alone are
    all responses, since a revisit could not name the first of them.
    """
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    facts = cut(
        pages.withColumn("content", content).select(
            "page_id",
            "url",
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").alias("bytes"),
            base32_sha1(F.col("content")).alias("sha1"),
        )
    )
    firsts = facts.groupBy("digest").agg(F.min("page_id").alias("first"))
    records = facts.join(firsts, "digest")
    revisit = (F.col("bytes") >= least_bytes) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        F.coalesce(_header(F.col("page_id"), "WARC-Record-ID"), F.lit("")),
        F.when(revisit, _header(F.col("first"), "WARC-Refers-To")).otherwise(""),
        F.when(
            revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        ).otherwise(""),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), target, F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Date: "),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.lit("\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string")),
        F.lit("\r\n\r\n"),
    )
    records.select("page_id", "digest", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")
    # Copies drop out within each task before the rest is dealt by digest, so each payload travels about once.
    (
        pages.select(content.alias("content"))
        .withColumn("digest", F.sha2("content", 256))
        .dropDuplicates(["digest"])
        .select("digest", "content")
        .write.parquet(f"{folder}/payloads")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every original record as ``record``: its header bytes, block and closing line breaks, ready for a WARC file.

    ``payload_bytes`` is the length of the whole payload, which a revisit's block
    leaves out. Stored bytes whose SHA-256 is not the digest they are kept under fail the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest"))
    payloads = stored.select(
        F.when(F.sha2("content", 256) == F.col("digest"), F.col("digest")).otherwise(broken).alias("digest"), "content"
    )
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "digest")
    revisit = F.decode("header", "UTF-8").contains("\r\nWARC-Type: revisit\r\n")
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("content"))
    return records.select(
        "page_id",
        F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"),
        F.octet_length("content").cast("long").alias("payload_bytes"),
    )


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write the records of an archive as ordinary WARC files into the new folder ``target``, one file a task."""
    ending = "\r\n\r\n"
    text = F.decode("record", "UTF-8")
    lines = read_archive(spark, folder).select(F.substring(text, F.lit(1), F.length(text) - len(ending)).alias("value"))
    lines.write.option("lineSep", ending).text(target)


def record_facts(records: DataFrame) -> DataFrame:
    """What rebuilt records say: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Everything but the length comes from the header within ``record``. The block
    of a response must have the digest that its header states; else this fails.
    """
    text = F.decode("record", "UTF-8")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("head", pattern, 1), F.lit(""))

    start = F.octet_length("head") + 4
    block = F.substring("record", start + 1, F.octet_length("record") - start - 4)
    said, kind = field(r"\r\nWARC-Payload-Digest: sha1:(\w+)"), field(r"\r\nWARC-Type: (\w+)")
    fine = (kind == "revisit") | (said == base32_sha1(block))
    return records.withColumn("head", F.substring_index(text, "\r\n\r\n", 1)).select(
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        "payload_bytes",
        F.when(fine, said).otherwise(F.raise_error(F.concat(F.lit("block does not match "), said))).alias("payload_digest"),
        kind.alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole pages table in the shared folder, rebuild its records and report each."""
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(corpus_table(spark, root, "pages"), folder)
    return record_facts(read_archive(spark, folder))
