"""Archive web pages as WARC records, storing equal payloads once.

Of pages with the same payload, the one with the largest id is stored as a
response and the others as revisits that refer to it. Reading back takes the
responses' facts from their payloads, and those of revisits from the response.

A null page is an empty payload, equal to other empty ones. A page without an id
is always a response. Rows that share both id and payload are all stored like
the one of that id. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.staging import saved, table
from tidewatch.llm.warc import base32_sha1, read_archives, write_archives
from tidewatch.session import work_dir

#: Shorter payloads are stored again each time.
LEAST_BYTES = 0
_URN = "urn:page:"


def archive_pages(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to archives under ``path``."""
    html = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), base32_sha1(F.encode(html, "utf-8")).alias("digest"))
    shared = known.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("times"))
    shared = saved(shared.where("times > 1 and first is not null").select("digest", "first"), "shared-payloads")
    urn = lambda c: F.concat(F.lit(f"<{_URN}"), F.col(c).cast("string"), F.lit(">"))
    records = known.join(shared, "digest", "left").select(
        urn("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.col("digest").alias("payload_digest"),
        F.when(F.col("page_id") < F.col("first"), urn("first")).alias("refers_to"),
        "html",
    )
    write_archives(records, path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Rows (page_id, payload_bytes, payload_digest, record_type, refers_to) of all
    archived pages."""
    number = lambda c: F.regexp_extract(c, rf"{_URN}(-?\d+)", 1).try_cast("long")
    responses = read_archives(spark, path, "record_type string, record_id string, payload binary").where("record_type = 'response'")
    stored = responses.select(
        number("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
    )
    stored = saved(stored, "archived-responses")
    revisits = read_archives(spark, path, "record_type string, record_id string, payload_digest string, refers_to string")
    revisits = revisits.where("record_type = 'revisit'").select(
        number("record_id").alias("page_id"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")
    )
    first = saved(stored.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct(), "archived-firsts")
    resolved = revisits.join(first, ["refers_to", "payload_digest"], "left")
    return stored.withColumn("refers_to", F.lit(None).cast("long")).unionByName(resolved)


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's pages under the shared folder, and read them back."""
    path = work_dir(spark, "archives")
    archive_pages(table(spark, folder, "pages"), path)
    return archived_pages(spark, path)
