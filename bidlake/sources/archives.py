"""Zip archives of report CSV files -> numbered lines.

`unpack_archives` unpacks archives on the executors: CSV members become
(ARCHIVE, MEMBER, LINE_NO, LINE) rows; inner zips are opened in place (their
members are named `<inner zip>/<member>`), however deep they lie. What can't be
read gives a row with an `error`, so one bad file never stops a run and none
goes unnoticed. A zip is not splittable, so one archive is unpacked by one task,
which holds one member at a time.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "ARCHIVE string, MEMBER string, LINE_NO bigint, LINE string, header_line_no bigint, error string"
COLUMNS = ["ARCHIVE", "MEMBER", "LINE_NO", "LINE", "header_line_no", "error"]
BATCH_LINES = 50_000
# Cut or altered content, passwords, unknown kinds of compression.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, OSError, ValueError)


def _members(content: bytes, prefix: str = "") -> Iterator[tuple[str, bytes | None, str | None]]:
    """Name and content of every CSV member, inner zips included, or the error that kept it from being read."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            name = f"{prefix}{info.filename}"
            kind = name.lower().rpartition(".")[2]
            if info.is_dir() or kind not in ("zip", "csv"):
                continue
            try:
                data = zf.read(info)
                if kind == "csv":
                    yield name, data, None
                else:
                    yield from _members(data, f"{name}/")
            except UNREADABLE as err:
                yield name, None, f"{type(err).__name__}: {err}"


def _rows(archive: str, content: bytes) -> Iterator[tuple]:
    """The lines of an archive. Each member, and the archive itself, ends with a row without a line."""
    error = None
    try:
        for member, data, failure in _members(content or b""):
            header = None
            # Lines end at LF or CRLF only; a final line break does not start another line.
            for i, line in enumerate(io.BytesIO(data or b""), start=1):
                # Lines come in order: the section is that of the latest header seen so far.
                header = i if line.startswith((b"I,", b"i,")) else header
                text = line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", errors="replace")
                yield archive, member, i, text, header, None
            yield archive, member, None, None, None, failure
    except UNREADABLE as err:
        error = f"{type(err).__name__}: {err}"
    yield archive, None, None, None, None, error


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frame = lambda rows: pd.DataFrame(rows, columns=COLUMNS).astype({"LINE_NO": "Int64", "header_line_no": "Int64"})
    for batch in batches:
        for archive, content in zip(batch["ARCHIVE"], batch["CONTENT"]):
            rows = []
            for row in _rows(archive, content):
                rows.append(row)
                if len(rows) >= BATCH_LINES:
                    yield frame(rows)
                    rows = []
            yield frame(rows)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Lines, members and errors of `archives` (`ARCHIVE`, `CONTENT`), see `SCHEMA`.

    A line also carries the line number of the section header it belongs to
    (null before a member's first header), so finding sections needs no
    shuffle. Rows without LINE_NO end a member, or the archive where MEMBER is
    null too; `error` tells why its content is missing.
    """
    return archives.select("ARCHIVE", "CONTENT").mapInPandas(_unpack, SCHEMA)


def _archive_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("ARCHIVE"), F.col("content").alias("CONTENT"))


def archive_lines(unpacked: DataFrame, sections: bool = False) -> DataFrame:
    """The lines among the rows of `unpack_archives`, with their section headers if `sections`."""
    return unpacked.where("LINE_NO is not null").select(*COLUMNS[: 5 if sections else 4])


def read_archives(spark: SparkSession, path: str, pattern: str = "*.zip", sections: bool = False) -> DataFrame:
    """Numbered lines of every CSV member of the zip archives under `path`; see `unpack_archives` for `sections`."""
    return archive_lines(unpack_archives(_archive_files(spark, path, pattern)), sections)


def count_members(unpacked: DataFrame) -> DataFrame:
    """One row per archive: how many CSV members it holds (inner zips included) and all read errors."""
    ends = unpacked.where("LINE_NO is null")
    named = F.concat_ws(" ", "MEMBER", "error")
    errors = F.array_join(F.array_sort(F.collect_list(F.when(F.col("error").isNotNull(), named))), "; ")
    return ends.groupBy("ARCHIVE").agg(F.count_if(F.col("MEMBER").isNotNull() & F.col("error").isNull()).cast("int").alias("csv_members"), F.nullif(errors, F.lit("")).alias("error"))


def archive_inventory(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """CSV members and read errors of each archive under `path`."""
    return count_members(unpack_archives(_archive_files(spark, path, pattern)))
