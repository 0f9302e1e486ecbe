"""Zip archives as a Spark data source: every member is planned as a task of its own."""

from __future__ import annotations

import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Python workers receive this module's functions by value, so tasks do not
# need the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "archive string, member string, line_no bigint, line string, error string"
_COLUMNS = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("error", pa.string())])
_BATCH = 10_000
# What reading a damaged, encrypted or unknown archive raises.
_DAMAGE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError)


@dataclass
class Member(InputPartition):
    """One file of an archive, or an archive that cannot be listed, with the reason."""

    archive: str
    name: str | None = None
    error: str | None = None


class ArchiveReader(DataSourceReader):
    """Plans from the archives' directories, which stand at their ends; no member is read for that."""

    def __init__(self, uri: str, suffix: str) -> None:
        self.uri, self.suffix = uri, suffix

    def partitions(self) -> list[Member]:
        system, root = pafs.FileSystem.from_uri(self.uri)
        found = system.get_file_info(root)
        files = [found] if found.type == pafs.FileType.File else system.get_file_info(pafs.FileSelector(root, recursive=True))
        planned = []
        for path in sorted(f.path for f in files if f.type == pafs.FileType.File and f.path.endswith(".zip")):
            try:
                with system.open_input_file(path) as data, zipfile.ZipFile(data) as archive:
                    planned += [Member(path, i.filename) for i in archive.infolist() if i.filename.endswith(self.suffix)]
            except _DAMAGE as exc:
                planned.append(Member(path, error=f"{type(exc).__name__}: {exc}"))
        return planned or [Member("")]  # Spark needs a partition even where there is nothing to read

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        path, name = partition.archive, partition.name
        if partition.error:
            yield self._batch([(path, None, None, None, partition.error)])
        if name is None:
            return
        system, _ = pafs.FileSystem.from_uri(self.uri)
        rows: list[tuple] = []
        try:
            with system.open_input_file(path) as data, zipfile.ZipFile(data) as archive, archive.open(name) as member:
                for number, line in enumerate(member, 1):
                    rows.append((path, name, number, line.rstrip(b"\r\n").decode("utf-8", "replace"), None))
                    if len(rows) == _BATCH:
                        yield self._batch(rows)
                        rows = []
        except _DAMAGE as exc:
            rows.append((path, name, None, None, f"{type(exc).__name__}: {exc}"))
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COLUMNS)], schema=_COLUMNS)


class ArchiveSource(DataSource):
    """``spark.read.format("zipped_lines")``: option path is an archive or a folder, suffix chooses the members."""

    @classmethod
    def name(cls) -> str:
        return "zipped_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("suffix", ".csv"))


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """``archive, member, line_no, line, error`` of the CSV members of every zip archive under ``path``.

    Members are read side by side, line by line, so an archive may be larger than a task's
    memory. An archive without a readable directory gives one row with the error; a member
    that turns out damaged gives its lines up to there and then the error. Leave out its lines by
    the error rows if only whole members will do. A line ends with a line feed, with or
    without a carriage return before it.
    """
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("zipped_lines").load(path)
