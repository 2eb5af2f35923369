"""A content-addressed web archive: headers of all records, payloads stored once.

The folder holds two Parquet tables.  ``records`` keeps every record's header
as it would stand in a WARC file.  ``payloads`` keeps each distinct payload
under its SHA-256 digest.  Reading joins the two and checks every digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import qcol

_PAGE_URN = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in the 32 upper-case letters and digits that WARC headers use."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(record_type: Column, page: Column, first: Column, url: Column, date: str, digest: Column, length: Column) -> Column:
    # Control characters would end a header line early.
    target = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "\r", "%0D"), "\n", "%0A")
    revisit = record_type == "revisit"
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit(f"WARC-Record-ID: <{_PAGE_URN}"), page, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_PAGE_URN}"), first, F.lit(">"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(length.cast("string"))),
        F.lit("\r\n"),
    )


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_bytes: int = 0,
) -> None:
    """Write one record per row of ``pages`` to the new folder ``path``.

    Of the records with the same payload, the one with the smallest id is the
    response and the others revisit it; payloads of under ``min_bytes`` bytes
    are responses every time.  NULL payloads are empty.  Rows that repeat the
    smallest id are all responses; an id of NULL comes first.
    """
    payload = F.coalesce(qcol(payload_col), F.lit("")).cast("binary")
    rows = pages.select(
        qcol(id_col).alias("page_id"), F.coalesce(qcol(id_col).cast("string"), F.lit("")).alias("page"), qcol(url_col).alias("url"), payload.alias("payload")
    ).select("*", F.sha2("payload", 256).alias("address"))
    firsts = rows.groupBy("address").agg(
        F.when(F.max(F.col("page_id").isNull()), F.lit("")).otherwise(F.min("page_id").cast("string")).alias("first")
    )
    stored = rows.select("address", F.col("page").alias("first"), "payload").join(firsts, ["address", "first"])
    stored.dropDuplicates(["address", "first"]).select("address", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")

    length = F.octet_length("payload")
    described = rows.select("address", "page", "url", length.alias("length"), base32_sha1(F.col("payload")).alias("digest"))
    is_first = (F.col("page") == F.col("first")) | (F.col("length") < min_bytes)
    record_type = F.when(is_first, "response").otherwise("revisit")
    header = _header(record_type, F.col("page"), F.col("first"), F.col("url"), date, F.col("digest"), F.col("length"))
    described.join(firsts, "address").select("address", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/records")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its header's fields and its full payload.

    Columns: ``page_id`` and ``refers_to`` as text, ``record_type``,
    ``payload_digest``, ``payload_bytes``, ``header`` and ``payload``.  Reading
    fails if a stored payload doesn't have the digest that it is stored under,
    or not the one that a record's header names.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address",
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("address"), base32_sha1(F.col("payload")))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address")))
        .alias("payload_digest"),
    )
    records = spark.read.parquet(f"{path}/records").select(
        "address",
        "header",
        _field("WARC-Record-ID", f"<{_PAGE_URN}([^>]*)>").alias("page_id"),
        _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", f"<{_PAGE_URN}([^>]*)>").alias("refers_to"),
        _field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("named_digest"),
    )
    digest = F.when(F.col("named_digest") == F.col("payload_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("wrong digest in the header of page "), "page_id"))
    )
    return records.join(payloads, "address").select(
        "page_id", "record_type", "refers_to", digest.alias("payload_digest"), "payload_bytes", "header", "payload"
    )
