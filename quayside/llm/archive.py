"""A content-addressed WARC archive.

Payload bytes are stored once under their SHA-256 digest, record headers apart from them. A record is put together
again by a join on the digest, byte for byte. Pages whose payload another page has already are ``revisit`` records
that refer to it; small payloads are not worth a reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always written as responses.
LEAST_SHARED = 100
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: Column) -> Column:
    """A record's identifier, a UUID made from the page's key."""
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(key.cast("string"), F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def header(fields: dict[str, Column]) -> Column:
    """The version line and the fields that are not null, each on a line of its own, and an empty line.

    Line breaks in values are escaped as in URLs, for they would end the field.
    """
    lines = (F.concat(F.lit(f"{name}: "), F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))) for name, value in fields.items())
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK * 2))


def write_archive(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write pages to ``folder``: distinct payloads under ``payloads``, one header per page under ``headers``.

    ``date`` is the capture time for all records, as in 2024-04-01T00:00:00Z. A null payload is an empty one, a null URL
    leaves its field out. Of equal payloads the page with the least key is the response; rows that repeat its key are
    responses too, and so are all where no page has a key.
    """
    stored = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    stored = stored.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    stored.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    digested = stored.select("page_id", "url", "digest", F.octet_length("payload").alias("size"))
    first = digested.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    linked = digested.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
    revisit = F.col("refers_to").isNotNull()
    text = header({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, record_id(F.col("refers_to"))),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, 0).otherwise(F.col("size")).cast("string"),
    })
    linked.select("page_id", "refers_to", "digest", text.alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, joined from header and payload.

    ``page_id``, ``record_type`` as the header says, ``refers_to`` (the response's page), ``header``, ``payload`` (a revisit's
    too), ``payload_bytes`` and ``payload_digest``, both taken from the stored bytes, and ``record``, the bytes of the WARC
    record. Reading fails if stored bytes don't match their digest.
    """
    found = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.unhex(found) == F.col("digest"), found).otherwise(F.raise_error(F.lit("a stored payload doesn't match its digest"))).alias("payload_digest"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "digest")
    kind = F.regexp_extract("header", "WARC-Type: ([a-z]+)", 1)
    body = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", kind.alias("record_type"), "refers_to", "header", "payload", "payload_bytes", "payload_digest",
                          F.concat(F.col("header").cast("binary"), body, F.lit((BREAK * 2).encode())).alias("record"))
