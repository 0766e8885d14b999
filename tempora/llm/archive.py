"""Content-addressed web archive: payloads once, record headers apart.

An archive is a folder of two Parquet tables.  ``payloads`` holds each
distinct payload once, under its SHA-256 digest.  ``headers`` holds, for every
WARC record, the exact header bytes and that digest.  Joining the two gives
back the original records, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import new_run_dir
from tempora.sources.tables import read_table

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CRAWL_DATE = "2025-06-30T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    digest = F.sha1(data)
    parts = [
        F.lpad(F.conv(F.substring(digest, first, 5), 16, 32), 4, "0") for first in range(1, 41, 5)
    ]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _record_id(page_id: Column, url: Column, copy: Column) -> Column:
    name = F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("")), copy.cast("string"), F.md5(url))
    return F.concat(F.lit("<urn:page:"), name, F.lit(">"))


def _header(record: DataFrame, date: str) -> Column:
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        record["size"].cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisit = record["refers_to"].isNotNull()
    fields = [
        (F.lit("WARC-Type"), F.when(revisit, "revisit").otherwise("response")),
        (F.lit("WARC-Record-ID"), record["record_id"]),
        (F.lit("WARC-Date"), F.lit(date)),
        (F.lit("WARC-Target-URI"), F.regexp_replace(record["url"], r"[\r\n]+", "%0A")),
        (F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha1:"), record["sha1"])),
        (F.lit("WARC-Refers-To"), record["refers_to"]),
        (F.lit("WARC-Profile"), F.when(revisit, REVISIT_PROFILE)),
        (F.lit("Content-Type"), F.lit("application/http; msgtype=response")),
        (
            F.lit("Content-Length"),
            (F.length(http) + F.when(revisit, 0).otherwise(record["size"])).cast("string"),
        ),
    ]
    lines = [F.concat(name, F.lit(": "), value, F.lit("\r\n")) for name, value in fields]
    return F.encode(F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("\r\n"), http), "UTF-8")


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, date: str = CRAWL_DATE) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the page in UTF-8; null html is an empty payload and a null
    url an empty one.  Of the rows with equal payloads of at least
    ``min_bytes`` bytes, the one with the smallest page id (a null id last,
    then by url) becomes the response and the others revisit it.  Repeated
    rows are separate records, told apart by a running copy number.
    """
    page = pages.select(
        "page_id",
        F.coalesce("url", F.lit("")).alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    owner = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"))
    page.groupBy("digest").agg(F.any_value("payload").alias("payload"), owner.alias("owner")).select(
        "digest",
        "owner.page_id",
        "owner.url",
        F.length("payload").cast("long").alias("size"),
        base32_sha1(F.col("payload")).alias("sha1"),
        "payload",
    ).write.option("compression", "zstd").parquet(f"{path}/payloads")

    stored = pages.sparkSession.read.parquet(f"{path}/payloads")
    owners = stored.select(
        "digest", "size", "sha1", _record_id(F.col("page_id"), F.col("url"), F.lit(1)).alias("owner_id")
    )
    copies = page.groupBy("page_id", "url", "digest").agg(F.count("*").alias("n"))
    records = (
        copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .join(owners, "digest")
        .withColumn("record_id", _record_id(F.col("page_id"), F.col("url"), F.col("copy")))
        .withColumn(
            "refers_to",
            F.when((F.col("record_id") != F.col("owner_id")) & (F.col("size") >= min_bytes), F.col("owner_id")),
        )
    )
    records.select("page_id", "digest", _header(records, date).alias("header")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/headers")


def _field(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: parsed fields, ``payload``, and the original ``record`` bytes.

    Every payload is held against the digest it is stored under and the one
    its header states; a damaged archive stops the read.  ``record`` of a
    revisit ends after its headers, as written; ``payload`` is the full one.
    """
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        "payload",
        F.when(sound, F.length("payload").cast("long"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
        .alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    text = F.decode("header", "UTF-8")
    kind = _field(text, "WARC-Type")
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads, "digest")
        .select(
            "page_id",
            _field(text, "WARC-Record-ID").alias("record_id"),
            _field(text, "WARC-Target-URI").alias("url"),
            kind.alias("record_type"),
            F.regexp_extract(_field(text, "WARC-Refers-To"), r"^<urn:page:(-?\d+):", 1)
            .try_cast("long")
            .alias("refers_to"),
            "payload_bytes",
            F.when(_field(text, "WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("payload_digest")),
                   F.col("payload_digest"))
            .otherwise(F.raise_error(F.lit("a record's stated digest does not match its payload")))
            .alias("payload_digest"),
            "payload",
            F.when(kind == "response", F.concat("header", "payload")).otherwise(F.col("header")).alias("record"),
        )
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and list its records."""
    path = new_run_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
