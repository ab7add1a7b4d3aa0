"""Report ingestion: report lines -> one raw table per section name, partitioned by archive date.

Steps of `ingest_archives`:
  1. archive date = first 8-digit run of the archive name; dates already
     recorded as finished are skipped (restart after a stop),
  2. sections are found and named, data lines are split into fields
     (`bidlake.sources.reports`), and staged once as a written table,
  3. per table name, fields become named string columns (one column set
     per distinct header layout, merged by name) and the table is written
     partitioned by archive date with dynamic partition overwrite, so a
     rerun of a date replaces exactly that date,
  4. finished dates are recorded, and the dataset -> table catalog is merged.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.sources.reports import (
    MEMBER,
    archive_date,
    data_lines,
    dataset_name,
    parse_rows_long,
    split_sections,
)
from bidlake.plans.storage import work_dir
from bidlake.sources.files import delete_own, exists, list_folders
from bidlake.sources.tables import read_raw

CATALOG_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("table_name", T.StringType())])
SUMMARY_COLUMNS = ["table_name", "archive_date", "archives", "members", "data_rows"]


def _column_name(name: str) -> str:
    """Header text as a Parquet-safe column name, in upper case, as reports spell columns in any case."""
    cleaned = "".join("_" if ch in " ,;{}()\n\t=" else ch for ch in name).upper()
    return cleaned or "_BLANK"


def column_places(layouts: list) -> dict[str, dict[str, int]]:
    """The columns of one table, with their place in each of its `header` layouts.

    Columns with equal names (see `_column_name`) are one; of columns that one
    header names twice, the last counts.
    """
    places: dict[str, dict[str, int]] = {}
    for layout in layouts:
        for column in layout["named_columns"]:
            places.setdefault(_column_name(column["name"]), {})[layout["header"]] = column["pos"]
    return places


def field_columns(layouts: list) -> list[Column]:
    """The fields of one table as named columns; a layout without a column gives null."""
    columns = []
    for name, by_header in column_places(layouts).items():
        value = F.lit(None).cast("string")
        for header, place in by_header.items():
            value = F.when(F.col("header") == header, F.try_element_at(F.col("fields"), F.lit(place + 5))).otherwise(value)
        columns.append(value.alias(name))
    return columns


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "report_lines")


def available_archive_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct archive dates of the landed report lines and how many archives carry each."""
    lines = report_lines(spark, folder)
    return (
        lines.select(archive_date(F.col("ARCHIVE")).alias("archive_date"), "ARCHIVE")
        .where(F.col("archive_date").isNotNull())
        .groupBy("archive_date")
        .agg(F.count_distinct("ARCHIVE").alias("n_archives"))
    )


def split_report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Sections of every report member with their names, headers and data line counts."""
    return split_sections(report_lines(spark, folder))


def parse_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every data field of every section, named by its header, in long form."""
    return parse_rows_long(report_lines(spark, folder))


def read_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "_catalog")
    if not exists(spark, path):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def update_catalog(spark: SparkSession, out_dir: str, found: DataFrame) -> DataFrame:
    """Merge newly found (dataset, table_name) pairs; append those not stored yet."""
    stored = read_catalog(spark, out_dir)
    new = found.select("dataset", "table_name").distinct().join(stored, ["dataset", "table_name"], "left_anti")
    if new.limit(1).count() > 0:
        new.write.mode("append").parquet(os.path.join(out_dir, "_catalog"))
    return read_catalog(spark, out_dir)


def _finished(spark: SparkSession, out_dir: str) -> DataFrame:
    """The archives whose rows are stored, as recorded at the end of each run."""
    path = os.path.join(out_dir, "_finished_archives")
    if not exists(spark, path):
        return spark.createDataFrame([], "ARCHIVE string")
    return spark.read.schema("ARCHIVE string").parquet(path)


SUMMARY_SCHEMA = "table_name string, archives bigint, members bigint, data_rows bigint, archive_date string"


def written_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per written table and archive date: archives, members and data rows it holds.

    Kept as a small table partitioned by archive date and replaced date by
    date with the tables themselves, so reporting never rescans raw tables.
    """
    path = os.path.join(out_dir, "_summary")
    if not exists(spark, path):
        return spark.createDataFrame([], "table_name string, archive_date string, archives bigint, members bigint, data_rows bigint")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_COLUMNS)


def ingest_archives(
    spark: SparkSession, lines: DataFrame, out_dir: str, dates: list[str] | None = None, rewrite: bool = False
) -> DataFrame:
    """Ingest report lines into `out_dir`; returns the per (table, date) summary of what is stored.

    `dates` limits the run to some archive dates. Dates whose archives are all
    recorded as finished are skipped unless `rewrite`; a date with an archive
    that arrived later is written anew from all its lines, so `lines` holds
    the earlier archives too.
    """
    dated = lines.withColumn("archive_date", archive_date(F.col("ARCHIVE"))).where(F.col("archive_date").isNotNull())
    if dates is not None:
        dated = dated.where(F.col("archive_date").isin(list(dates)))
    archives = dated.select("archive_date", "ARCHIVE").distinct()
    if not rewrite:
        archives = archives.join(_finished(spark, out_dir), "ARCHIVE", "left_anti")
    # Dates of this run, fixed before anything is written (one value per archive date).
    run_dates = [r["archive_date"] for r in archives.select("archive_date").distinct().collect()]
    dated = dated.where(F.col("archive_date").isin(run_dates))
    if run_dates:
        stage = os.path.join(out_dir, "_staging", uuid.uuid4().hex[:12])
        rows = data_lines(dated.drop("archive_date")).withColumn("archive_date", archive_date(F.col("ARCHIVE")))
        rows.write.partitionBy("table_name").parquet(stage)
        staged = spark.read.parquet(stage)
        layouts = staged.select("table_name", "header", "named_columns").distinct().collect()
        by_table: dict[str, list] = {}
        for row in layouts:
            by_table.setdefault(row["table_name"], []).append(row)
        for table, table_layouts in sorted(by_table.items()):
            out = staged.where(F.col("table_name") == table).select(*MEMBER, "LINE_NO", "archive_date", *field_columns(table_layouts))
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("archive_date")
                .parquet(os.path.join(out_dir, "tables", table))
            )
        summary = staged.groupBy("table_name", F.col("archive_date").cast("string").alias("archive_date")).agg(
            F.count_distinct("ARCHIVE").alias("archives"),
            F.count_distinct("ARCHIVE", "MEMBER").alias("members"),
            F.count(F.lit(1)).alias("data_rows"),
        )
        (
            summary.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive_date")
            .parquet(os.path.join(out_dir, "_summary"))
        )
        found = staged.select(dataset_name(F.col("ARCHIVE")).alias("dataset"), "table_name")
        update_catalog(spark, out_dir, found)
        delete_own(spark, stage)
        dated.select("ARCHIVE").distinct().write.mode("append").parquet(os.path.join(out_dir, "_finished_archives"))
    return written_summary(spark, out_dir)


def pending_dates(available: DataFrame, parquet_dates: DataFrame, csv_dates: DataFrame) -> DataFrame:
    """Planning of the next ingestion: (archive_date, action).

    'fetch': available dates found neither in raw Parquet nor in extracted
    CSV; 'reprocess': dates with extracted CSV but no raw Parquet. When both
    sets are empty there is nothing to do.
    """
    a = available.select("archive_date").distinct()
    p = parquet_dates.select("archive_date").distinct()
    c = csv_dates.select("archive_date").distinct()
    fetch = a.join(p.unionByName(c), "archive_date", "left_anti").withColumn("action", F.lit("fetch"))
    reprocess = c.join(p, "archive_date", "left_anti").withColumn("action", F.lit("reprocess"))
    return fetch.unionByName(reprocess)


def pending_work(listing: DataFrame) -> DataFrame:
    """What to do next per DATASET and archive date, from a listing of files (`PATH`, `PLACE`, `DATASET`).

    'fetch': the source's index has an archive of the date, and neither stored
    tables nor unpacked reports do; 'reprocess': only unpacked reports exist.
    Files without a date, other kinds of files and unfinished writes don't count.
    """
    suffix = {"archive": "%.zip", "csv": "%.csv", "parquet": "%.parquet"}
    dated = listing.withColumn("archive_date", archive_date(F.col("PATH"))).where(F.col("archive_date").isNotNull())
    present = {place: F.coalesce(F.bool_or((F.col("PLACE") == place) & F.lower("PATH").like(kind)), F.lit(False)) for place, kind in suffix.items()}
    found = dated.groupBy("DATASET", "archive_date").agg(*(has.alias(place) for place, has in present.items()))
    action = F.when(F.col("csv"), "reprocess").when(F.col("archive"), "fetch")
    return found.where("not parquet").select("DATASET", "archive_date", action.alias("action")).where("action is not null")


def pending_archive_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Archive dates still to be fetched or processed, from the landed listing of files."""
    return pending_work(read_raw(spark, folder, "folder_listing"))


def ingested_dates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Archive dates present as partitions of any ingested raw table (folder listing only)."""
    tables_dir = os.path.join(out_dir, "tables")
    found = set()
    for table in list_folders(spark, tables_dir):
        for part in list_folders(spark, os.path.join(tables_dir, table)):
            if part.startswith("archive_date="):
                found.add(part.split("=", 1)[1])
    return spark.createDataFrame([(d,) for d in sorted(found)], "archive_date string")


def csv_dates(spark: SparkSession, csv_dir: str, pattern: str = "*") -> DataFrame:
    """Archive dates of extracted CSV folders holding at least one file (file listing, no content read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(csv_dir)
    tail = F.regexp_extract(F.col("path"), r"([^/]*/[^/]*)$", 1)
    return files.select(F.nullif(F.regexp_extract(tail, r"(\d{8})", 1), F.lit("")).alias("archive_date")).where(
        F.col("archive_date").isNotNull()
    ).distinct()


def ingest_report_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed report line into a fresh folder and report what was written."""
    return ingest_archives(spark, report_lines(spark, folder), work_dir(spark, "ingest"))


def ingest_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion stopped after the first archive date, then resumed to the end."""
    lines = report_lines(spark, folder)
    out = work_dir(spark, "ingest_restart")
    first = lines.select(archive_date(F.col("ARCHIVE")).alias("d")).where(F.col("d").isNotNull()).agg(F.min("d")).first()[0]
    if first is not None:
        ingest_archives(spark, lines, out, dates=[first])
    return ingest_archives(spark, lines, out)


def report_table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset -> table names found in sections with at least one data row, merged into a stored catalog."""
    sections = split_sections(report_lines(spark, folder)).where(F.col("data_rows") > 0)
    found = sections.select(dataset_name(F.col("ARCHIVE")).alias("dataset"), "table_name")
    out = work_dir(spark, "catalog")
    update_catalog(spark, out, found)
    return update_catalog(spark, out, found)


# Reference SQL (DuckDB, raw tables as views) stating what each query returns.

_FIELDS = "list_transform(regexp_extract_all(LINE || ',', '(\"[^\"]*\"|[^,\"]*),', 1), lambda x: replace(x, '\"', ''))"

_SECTIONS = f"""WITH h AS (
  SELECT ARCHIVE, MEMBER, LINE_NO AS header_line_no, {_FIELDS} AS f
  FROM report_lines WHERE regexp_matches(LINE, '^[Ii],')),
hn AS (
  SELECT *, count(*) OVER (PARTITION BY ARCHIVE, MEMBER) AS nh,
         row_number() OVER (PARTITION BY ARCHIVE, MEMBER ORDER BY header_line_no) AS section_no FROM h),
hb AS (
  SELECT *, upper(regexp_replace(CASE WHEN nh = 1 THEN coalesce(f[2], '') WHEN coalesce(f[3], '') <> '' THEN f[3]
                                      ELSE coalesce(f[2], '') END, '[^A-Za-z0-9_]', '_', 'g')) AS base FROM hn),
heads AS (
  SELECT ARCHIVE, MEMBER, CAST(section_no AS INTEGER) AS section_no,
         CASE WHEN rep = 1 THEN base ELSE base || '_' || CAST(rep AS VARCHAR) END AS table_name,
         header_line_no, array_to_string(f[5:], ',') AS header, f[5:] AS cols
  FROM (SELECT *, row_number() OVER (PARTITION BY ARCHIVE, MEMBER, base ORDER BY header_line_no) AS rep FROM hb)),
dl AS (
  SELECT l.ARCHIVE, l.MEMBER, l.LINE_NO, l.LINE, h.header_line_no, h.table_name, h.cols
  FROM report_lines l ASOF JOIN heads h
    ON l.ARCHIVE = h.ARCHIVE AND l.MEMBER = h.MEMBER AND l.LINE_NO >= h.header_line_no
  WHERE starts_with(l.LINE, 'D,'))
"""

SPLIT_REPORT_SECTIONS_SQL = _SECTIONS + """SELECT h.ARCHIVE, h.MEMBER, h.section_no, h.table_name, h.header_line_no, h.header,
       CAST(count(dl.LINE_NO) AS BIGINT) AS data_rows
FROM heads h LEFT JOIN dl ON h.ARCHIVE = dl.ARCHIVE AND h.MEMBER = dl.MEMBER AND h.header_line_no = dl.header_line_no
GROUP BY ALL"""

PARSE_REPORT_ROWS_SQL = _SECTIONS + f"""SELECT ARCHIVE, MEMBER, LINE_NO, table_name, column_name, v[pos + 5] AS value FROM (
  SELECT ARCHIVE, MEMBER, LINE_NO, table_name, {_FIELDS} AS v, unnest(cols) AS column_name,
         unnest(range(len(cols))) AS pos FROM dl)
QUALIFY pos = max(pos) OVER (PARTITION BY ARCHIVE, MEMBER, LINE_NO, column_name)"""

AVAILABLE_ARCHIVE_DATES_SQL = """SELECT regexp_extract(ARCHIVE, '([0-9]{8})', 1) AS archive_date, count(DISTINCT ARCHIVE) AS n_archives
FROM report_lines WHERE regexp_matches(ARCHIVE, '[0-9]{8}') GROUP BY ALL"""

INGEST_REPORT_ARCHIVES_SQL = _SECTIONS + """SELECT table_name, regexp_extract(ARCHIVE, '([0-9]{8})', 1) AS archive_date,
       count(DISTINCT ARCHIVE) AS archives, count(DISTINCT (ARCHIVE, MEMBER)) AS members, count(*) AS data_rows
FROM dl WHERE regexp_matches(ARCHIVE, '[0-9]{8}') GROUP BY ALL"""

INGEST_RESTART_AFTER_STOP_SQL = INGEST_REPORT_ARCHIVES_SQL

REPORT_TABLE_CATALOG_SQL = _SECTIONS + """SELECT DISTINCT regexp_extract(ARCHIVE, '^(.*?)_[0-9]{8}', 1) AS dataset, table_name FROM dl"""
