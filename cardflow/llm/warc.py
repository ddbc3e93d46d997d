"""A web archive that keeps each payload once, under its digest.

The archive has two tables.  ``payloads`` holds the bytes of every distinct payload with their
SHA-256.  ``records`` holds one row per record: the exact header block, as it stands in a WARC
file, and the digest of its payload.  Reading joins the two, checks the bytes against the digest
and gives back whole WARC records.

Of records with equal payloads, the one with the largest id is a ``response``; the others
are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import new_work_dir

_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "header string, content string"
_PAYLOADS = "content string, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as WARC headers write it."""
    # Five hexadecimal digits are four digits of base 32, where Spark counts 0-9 and A-V.
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(min_bytes: int) -> Column:
    """The header block of a record, HTTP header included."""
    revisit = (F.col("size") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("latest"))
    http = F.concat_ws(
        _LINE,
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("size")),
        F.lit(_LINE),
    )
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("latest").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(_LINE),
    ]
    return F.concat(F.concat_ws(_LINE, *lines), http)


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01 00:00:00", min_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    The payload is the html in UTF-8; a null is empty.  A null ``url`` leaves its header line
    out.  Payloads under ``min_bytes`` bytes are never revisited.  Where rows repeat the largest id
    of a payload, all of them are responses; the payload is still stored once.  Of rows without
    an id, all are revisits if any row has one, else all are responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    latest = rows.groupBy("content").agg(F.max("page_id").alias("latest"))
    facts = rows.select(
        "page_id",
        "url",
        "content",
        F.octet_length("payload").alias("size"),
        base32_sha1(F.col("payload")).alias("sha1"),
        F.to_timestamp(F.lit(date)).alias("date"),
    )
    records = facts.join(latest, "content").select(_header(min_bytes).alias("header"), "content")
    records.write.parquet(f"{path}/records")
    # Compared, not equated, the id is no join key: rows stay dealt by content, as removing repeats needs them.
    owners = rows.select("page_id", "payload", "content").join(
        latest.withColumnRenamed("content", "_content"),
        (F.col("content") == F.col("_content")) & (F.col("latest").isNull() | (F.col("page_id") >= F.col("latest"))),
        "left_semi",
    )
    owners.dropDuplicates(["content"]).select("content", "payload").write.option("compression", "zstd").parquet(
        f"{path}/payloads"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (null for responses), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``payload``, and ``record``, the bytes of the whole WARC
    record.  Reading fails if bytes don't have the digest that they are stored under.
    """
    records = spark.read.schema(_RECORDS).parquet(f"{path}/records")
    stored = spark.read.schema(_PAYLOADS).parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("content"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("Damaged payload "), F.col("content"))).cast("binary")
    )
    payloads = stored.select("content", sound.alias("payload")).select(
        "content",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )

    def line(name: str, pattern: str = "([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    kind = line("WARC-Type")
    body = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(payloads, "content").select(
        line("WARC-Record-ID", "<urn:page:(-?[0-9]*)>").cast("long").alias("page_id"),
        line("WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        line("WARC-Refers-To", "<urn:page:(-?[0-9]*)>").cast("long").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"),
    )


def pages_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` table to an archive in the shared folder and list what it reads back."""
    path = new_work_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
