"""WARC archives: a distributed writer and a Spark data source.

The writer is a plain text sink: every record is one value and the record
separator is the line separator, so archives can be written to any file system
that Spark reaches. Pages whose payload occurs more than once are stored in full
only once; the others become revisit records that refer to it.

The reader is a Python data source named `warc`. It plans partitions over whole
files, takes equality filters on the record type and other headers, parses a
record's headers first, and passes over the payload of records that do not match
or when payloads are not asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition

# Column and header of what can be filtered before a payload is read.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"


def payload_digest(payload: str | Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base 32."""
    digest = F.sha1(payload)
    # 10 hexadecimal digits are 40 bits, which are 8 digits to the base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per page into gzip-compressed archives in the new folder `path`.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with
    the largest id is a `response` record with the payload; the others are
    `revisit` records that refer to it. Smaller payloads are always stored.

    A null payload counts as empty, and a null url is left out. A page with a
    null id is always a response. Repeated rows give a record each.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.regexp_replace(F.col(url_col), r"[\r\n]+", "").alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest("payload"))
    originals = rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("same")).agg(
        F.max("order").alias("original"))
    big = F.octet_length("payload") >= least_bytes
    rows = rows.join(originals, F.col("digest") == F.col("same"), "left")
    revisit = F.coalesce(big & (F.col("order") != F.col("original")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    records = rows.withColumn("block", block).select(F.concat(headers, F.lit("\r\n\r\n"), "block").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives under `path`; with `payload=False` the payload column is null.

    Registers the data source and turns on the session's filter pushdown for
    Python data sources, which is off by default.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


@dataclass
class ArchiveFiles(InputPartition):
    """Files that one task reads."""

    paths: tuple[str, ...]


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder or file)`; options: `payload`, `partition_bytes`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.payload = options.get("payload", "true") == "true"
        self.partition_bytes = int(options.get("partition_bytes", 32 << 20))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, EqualNullSafe, In)) else None
            if column not in HEADERS:
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[ArchiveFiles]:
        """Whole files, small ones together up to `partition_bytes`."""
        files, root = pafs.FileSystem.from_uri(self.path)
        found = files.get_file_info(root)
        if found.type == pafs.FileType.Directory:
            found = files.get_file_info(pafs.FileSelector(root, recursive=True))
        else:
            found = [found]
        groups: list[list[str]] = []
        room = 0
        for f in sorted((f for f in found if f.type == pafs.FileType.File and f.base_name[0] not in "._"), key=lambda f: f.path):
            if not groups or f.size > room:
                groups.append([])
                room = self.partition_bytes
            groups[-1].append(f.path)
            room -= f.size
        return [ArchiveFiles(tuple(g)) for g in groups] or [ArchiveFiles(())]

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        files, _ = pafs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with files.open_input_stream(path, compression=None) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                yield from self._records(stream)

    def _records(self, stream) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            found = _headers(stream)
            length = int(found["content-length"])
            row = {c: found.get(h) for c, h in HEADERS.items()}
            if any(row[c] not in values for c, values in self.wanted.items()):
                _skip(stream, length)
                continue
            size = payload = None
            if "http" in found.get("content-type", ""):
                counted = _Counted(stream)
                counted.readline()
                size = int(_headers(counted).get("content-length", 0))
                length -= counted.read_bytes
            if self.payload and row["record_type"] != "revisit":
                payload = stream.read(length)
            else:
                _skip(stream, length)
            yield (*row.values(), length if size is None else size, payload)


class _Counted:
    """Lines of a stream, with the number of bytes they took."""

    def __init__(self, stream):
        self.stream, self.read_bytes = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.read_bytes += len(line)
        return line


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream, length: int) -> None:
    while length > 0:
        length -= len(stream.read(min(length, 1 << 16))) or length
