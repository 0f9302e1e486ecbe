"""Web archives in WARC format: a writer on Spark's text sink and a Python data source that reads them."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from shelfcast.llm.common import small_side, stored

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Columns of the source and the record headers that fill them.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "WARC-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"


def write_archives(pages: DataFrame, path: str, least: int = 1000) -> None:
    """Write one WARC record per row of ``pages(page_id, url, html)`` to files under ``path``.

    The payload is the html in UTF-8; null html is an empty payload. Of records with
    equal payloads of at least ``least`` bytes, the one with the largest page_id holds
    the payload and the others are revisits that refer to it. Control characters and
    blanks in a url are escaped, a null url is left out. A page without a page_id gets
    a random record id and always holds its payload. Files are written by Spark,
    so any of its file systems will do; an empty table gives an archive without records.
    """
    payload = F.coalesce("html", F.lit(""))
    marks = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    kept = marks.where(F.col("size") >= least).groupBy("digest", "size").agg(F.max("page_id").alias("original"))
    # Roles are found on digests alone; pages meet them by page_id, which no hot payload skews.
    roles = small_side(stored(
        marks.join(kept, ["digest", "size"]).where("page_id < original").select("page_id", "original").distinct(), "roles"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("original").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(payload))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line(HEADERS["type"], F.when(revisit, "revisit").otherwise("response")),
        line(HEADERS["record_id"], F.coalesce(urn("page_id"), F.expr("concat('<urn:uuid:', uuid(), '>')"))),
        line(HEADERS["date"], F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line(HEADERS["target_uri"], F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")), F.lit("")),
        F.when(revisit, F.concat(line(HEADERS["refers_to"], urn("original")), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line(HEADERS["payload_digest"], F.concat(F.lit("sha1:"), F.sha1(payload.cast("binary")))),
        line(HEADERS["payload_length"], F.octet_length(payload).cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    pages.join(roles, "page_id", "left").select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


@dataclass
class ArchiveFile(InputPartition):
    """One archive file to read; an empty path stands for an archive without records."""

    path: str


class WarcReader(DataSourceReader):
    """Reads records header first and skips those that a pushed filter rules out."""

    def __init__(self, options):
        self.uri = options["path"]
        self.payload = str(options.get("payload", "true")).lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and IN filters on header columns; Spark evaluates the rest."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADERS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column in self.wanted and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, path = pafs.FileSystem.from_uri(self.uri)
        found = system.get_file_info(path)
        if found.type == pafs.FileType.File:
            return [ArchiveFile(path)]
        files = system.get_file_info(pafs.FileSelector(path, recursive=True))
        # Spark needs a partition even where there is nothing to read.
        return [ArchiveFile(f.path) for f in files if f.type == pafs.FileType.File and f.size and f.base_name[0] not in "._"] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, _ = pafs.FileSystem.from_uri(self.uri)
        kinds = [*[pa.string()] * len(HEADERS), pa.binary()]
        names = [*HEADERS, "payload"]
        with io.BufferedReader(system.open_input_file(partition.path), 1 << 20) as archive:
            rows, held = [], 0
            for row in self._records(archive):
                rows.append(row)
                held += len(row[-1] or b"") + 500
                if held > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def _records(self, archive: io.BufferedReader) -> Iterator[tuple]:
        while line := archive.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record at byte {archive.tell() - len(line)}")
            headers = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            size = int(headers["content-length"])
            row = [headers.get(h.lower()) for h in HEADERS.values()]
            if any(v not in self.wanted[c] for c, v in zip(HEADERS, row) if c in self.wanted):
                archive.seek(size, io.SEEK_CUR)
            elif not self.payload or headers.get("warc-type") == "revisit":
                archive.seek(size, io.SEEK_CUR)
                yield *row, None
            else:
                block = archive.read(size)
                is_http = headers.get("content-type", "").startswith("application/http")
                yield *row, block.partition(b"\r\n\r\n")[2] if is_http else block


class WarcSource(DataSource):
    """``spark.read.format("warc")``: option path is a file or folder, payload=false skips all payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives under ``path``, one row each; revisits have a null payload.

    Each file is one partition. Equality filters on header columns are applied
    before a record's payload is read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
