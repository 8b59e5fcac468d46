"""WARC archives: a Spark data source that reads them, and a writer.

The reader deals files out to partitions by size. It takes equality filters on
the record type and other header columns, reads each record's headers first, and
passes over the content of records that no filter lets through, or whose payload
the asked columns do not need. Archives may be plain or gzipped.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

#: Columns taken from a record's headers.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
#: Stored bytes that one task reads, unless a single file has more.
PARTITION_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20
_SKIP = 1 << 20


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str] = field(default_factory=list)
    size: int = 0


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def _read_headers(stream: BufferedReader) -> dict[str, str] | None:
    """Headers of the next record by lower-case name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record should begin here, but there is {line[:40]!r}")
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                name = HEADERS[f.attribute[0]]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        system, path = _filesystem(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        parts = [Files()]
        for info in sorted((i for i in found if i.is_file and i.base_name[0] not in "._"), key=lambda i: i.path):
            if parts[-1].size and parts[-1].size + info.size > PARTITION_BYTES:
                parts.append(Files())
            parts[-1].paths.append(info.path)
            parts[-1].size += info.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _filesystem(self.path)
        rows, size = [], 0
        for path in partition.paths:
            raw = system.open_input_stream(path, compression=None)
            with BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, _SKIP) as stream:
                for row in self._records(stream):
                    rows.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size > _BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns], self.columns)

    def _records(self, stream: BufferedReader) -> Iterator[dict]:
        while (headers := _read_headers(stream)) is not None:
            left = int(headers["content-length"])
            passed = all(headers.get(name) in values for name, values in self.wanted.items())
            row = {c: headers.get(name) for c, name in HEADERS.items()}
            if passed and "payload" in self.columns:
                block, left = stream.read(left), 0
                http = headers.get("content-type", "").startswith("application/http")
                row["payload"] = block.partition(b"\r\n\r\n")[2] if http else block
            while left:
                left -= len(stream.read(min(left, _SKIP))) or left
            if passed:
                yield row


class WarcDataSource(DataSource):
    """``spark.read.format("warc").schema(...).load(folder)``; the schema names any
    of the columns of ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of all archives under ``path``. Turns on the session's setting for
    filters that Python data sources take."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(columns).load(path)


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32: each 10 hexadecimal digits
    are 8 digits to base 32, whose usual signs are then exchanged."""
    digest = F.sha1(data)
    parts = (F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(records: DataFrame, path: str) -> None:
    """Write rows (record_id, target_uri, payload_digest, refers_to, html) as
    gzipped archives. A row that refers to another one becomes a revisit record
    without payload, any other a response. Nulls leave out their header."""
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    one_line = lambda c: F.regexp_replace(c, r"[\x00-\x1F]", " ")
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), one_line(value), F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("target_uri")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Refers-To", F.col("refers_to")),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit("\r\n\r\n"),
        F.col("block"),
    )
    written = records.withColumn("block", block).select(record.alias("value"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
