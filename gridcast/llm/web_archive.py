"""A content-addressed web archive: each payload stored once, record headers apart.

An archive is a folder with two Parquet tables.  ``payloads`` holds the bytes
of every distinct payload under its SHA-256; ``records`` holds the exact WARC
header block of every record and the payload it names.  Joining them gives
back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """The upper-case base32 SHA-1 of binary ``data``: ten hex digits are eight base32 digits."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row of ``pages`` to the new archive ``folder``.

    Of pages with equal payloads the one with the largest id is a
    ``response``; the others are ``revisit`` records that refer to it and
    have no bytes of their own.  A NULL html is an empty payload, a NULL url
    an empty one.  Rows that repeat an id have a record each, and one of them
    at most is the response.  A page without an id is a response only if no
    page with an id has its payload; its record is named by a row number.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    )
    named = rows.select(
        "page_id",
        "url",
        F.unhex(F.sha2("payload", 256)).alias("payload_key"),
        base32_sha1(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("bytes"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    # NULL is the smallest id here.
    responses = named.groupBy("payload_key").agg(F.max(F.struct("page_id", "row")).alias("response"))
    typed = named.join(responses, "payload_key").withColumn("revisit", F.col("row") != F.col("response.row"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def uri(page_id: str, row: str) -> Column:
        page = F.concat(F.lit("page:"), F.col(page_id).cast("string"))
        return F.concat(F.lit("<urn:"), F.coalesce(page, F.concat(F.lit("row:"), F.col(row).cast("string"))), F.lit(">"))

    length = F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("bytes") + len(HTTP_HEAD))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", uri("page_id", "row")),
        line("WARC-Date", date),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Refers-To", uri("response.page_id", "response.row")),
            line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
    )
    typed.select(header.alias("header"), "payload_key").write.parquet(f"{folder}/records")
    rows.select(F.unhex(F.sha2("payload", 256)).alias("payload_key"), "payload").dropDuplicates(["payload_key"]).write.parquet(
        f"{folder}/payloads"
    )


def _verified(payloads: DataFrame) -> DataFrame:
    """``payloads``, failing on bytes that do not match the digest they are stored under."""
    same = F.unhex(F.sha2("payload", 256)) == F.col("payload_key")
    return payloads.withColumn(
        "payload", F.when(same, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary"))
    )


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def _page(name: str) -> Column:
    """The page id in a header field; NULL if the field is missing or names a page without an id."""
    found = F.regexp_extract(_field(name), r"^<urn:page:(-?\d+)>$", 1)
    return F.when(found != "", found).cast("long")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest``.

    Size and digest are computed from the stored payload bytes, once per
    payload; a record whose header names another digest fails the read.
    """
    stored = _verified(spark.read.parquet(f"{folder}/payloads")).select(
        "payload_key", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    found = spark.read.parquet(f"{folder}/records").join(stored, "payload_key", "left")
    named = _field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_digest"))
    return found.select(
        _page("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        _page("WARC-Refers-To").alias("refers_to"),
        "payload_bytes",
        F.when(named, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a record's payload is missing or has another digest"))).alias("payload_digest"),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it stands in a WARC file: ``page_id, record`` (binary), and its page's ``payload``."""
    found = spark.read.parquet(f"{folder}/records").join(_verified(spark.read.parquet(f"{folder}/payloads")), "payload_key")
    head = F.encode("header", "UTF-8")
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    block = F.concat(F.encode(F.lit(HTTP_HEAD), "UTF-8"), F.col("payload"))
    return found.select(
        _page("WARC-Record-ID").alias("page_id"),
        F.when(_field("WARC-Type") == "revisit", F.concat(head, end)).otherwise(F.concat(head, block, end)).alias("record"),
        "payload",
    )
