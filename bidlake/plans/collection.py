"""From landed report archives to filtered tables and clearing prices, archive by archive.

Layout of the output folder:
  raw/<TABLE>/ARCHIVE=<archive>/   every section's data lines as named text columns
  tables/, units/                  filtered tables by market date, each row with its archive
                                   as FILE_NAME (see `bidlake.plans.day_store`)
  _archives/                       one row for each archive and table, each error, and each
                                   archive without data, written when all else is stored
  clearing_history/                clearing points by market date
  _history/                        archives whose dates the clearing points cover

An archive that can't be opened is recorded and tried again by the next run; all
others are done once. Only readable parts of an archive are stored, and its
broken inner archives are recorded. A run that stops part-way leaves no record,
so the next one stores the same folders again.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators.enrich import load_unit_map
from bidlake.operators.rules import REPORT_TO_RULE, RULES, TableRule
from bidlake.plans.bidstack import read_history, write_history
from bidlake.plans.day_store import SOURCE, DayStore
from bidlake.plans.ingest import column_places, field_columns
from bidlake.plans.storage import work_dir
from bidlake.sources.archives import SCHEMA, archive_lines, count_members, unpack_archives
from bidlake.sources.files import exists
from bidlake.sources.reports import data_lines
from bidlake.sources.tables import read_raw

RECORD = "ARCHIVE string, table_name string, raw_rows bigint, filtered_rows bigint, MEMBER string, error string, failed boolean"


def archive_record(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each run found in each archive: rows per table, errors, and whether the archive `failed` as a whole."""
    path = os.path.join(out_dir, "_archives")
    return spark.read.schema(RECORD).parquet(path) if exists(spark, path) else spark.createDataFrame([], RECORD)


def archive_account(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per archive and table: data rows and how many of them its rule keeps; archives without data have one row of zeros."""
    record = archive_record(spark, out_dir)
    done = record.where("not failed").select("ARCHIVE")
    failing = record.where("failed").join(done, "ARCHIVE", "left_anti")
    rows = record.where("not failed and raw_rows is not null").unionByName(failing.where("raw_rows is not null"))
    return rows.select("ARCHIVE", "table_name", "raw_rows", "filtered_rows").distinct()


def mandatory_columns(rule: TableRule) -> list[str]:
    return [w.name for w in rule.wanted] if rule.strict else []


def _store_raw(staged: DataFrame, table: str, layouts: list, path: str) -> None:
    """Store the lines of one table as named columns, in a folder for each archive."""
    rows = staged.where(F.col("table_name") == table).select("ARCHIVE", "MEMBER", "LINE_NO", F.col("header").alias("SECTION_HEADER"), *field_columns(layouts))
    rows.hint("rebalance", "ARCHIVE").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ARCHIVE").parquet(path)


def _filter_raw(store: DayStore, table: str, layouts: list, path: str, archives: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Store the rows that the table's rule keeps of these archives; returns their number per archive."""
    spark, name = store.spark, REPORT_TO_RULE[table]
    named = column_places(layouts)
    fields = ", ".join(["SECTION_HEADER string", *(f"`{column}` string" for column in named), "ARCHIVE string"])
    raw = spark.read.schema(fields).parquet(path).join(archives, "ARCHIVE", "left_semi")
    for column in mandatory_columns(RULES[name]):  # a section without it gives no rows
        raw = raw.where(F.array_contains(F.split(F.upper("SECTION_HEADER"), ","), column))
    empty_is_null = [F.nullif(F.col(f"`{column}`"), F.lit("")).alias(column) for column in named]
    store.store(name, raw.select(F.col("ARCHIVE").alias(SOURCE), *empty_is_null), unit_map)
    kept = store.stored(name).join(archives.withColumnRenamed("ARCHIVE", SOURCE), SOURCE, "left_semi")
    return kept.groupBy(F.col(SOURCE).alias("ARCHIVE"), F.lit(table).alias("table_name")).agg(F.count("*").alias("filtered_rows"))


def collect_archives(spark: SparkSession, archives: DataFrame, unit_map: DataFrame, out_dir: str, parallel_tables: int = 4) -> DataFrame:
    """Store what is new in `archives` (`ARCHIVE`, `CONTENT`), raw and filtered; returns the account of all archives so far."""
    done = archive_record(spark, out_dir).where("not failed").select("ARCHIVE").distinct()
    work = work_dir(spark, "archives")
    unpack_archives(archives.join(done, "ARCHIVE", "left_anti")).write.parquet(f"{work}/lines")
    unpacked = spark.read.schema(SCHEMA).parquet(f"{work}/lines")
    ends = unpacked.where("LINE_NO is null")
    if ends.isEmpty():
        return archive_account(spark, out_dir)
    data_lines(archive_lines(unpacked, sections=True)).write.partitionBy("table_name").parquet(f"{work}/rows")
    counts = None
    if not unpacked.where("LINE like 'D,%' and header_line_no is not null").isEmpty():
        counts = _store_tables(spark, spark.read.parquet(f"{work}/rows"), unit_map, out_dir, parallel_tables)
    found = ends.groupBy("ARCHIVE").agg(F.bool_or(F.col("MEMBER").isNull() & F.col("error").isNotNull()).alias("failed"))
    if counts is None:
        counts = spark.createDataFrame([], "ARCHIVE string, table_name string, raw_rows bigint, filtered_rows bigint")
    account = found.join(counts, "ARCHIVE", "left")
    empty = F.col("table_name").isNull()
    account = account.withColumns({"raw_rows": F.coalesce("raw_rows", F.lit(0)), "filtered_rows": F.when(empty, F.lit(0)).otherwise(F.col("filtered_rows"))})
    errors = ends.where("error is not null").select("ARCHIVE", "MEMBER", "error").join(found, "ARCHIVE")
    record = account.unionByName(errors, allowMissingColumns=True)
    fields = spark.createDataFrame([], RECORD).columns
    record.select(*fields).write.mode("append").parquet(os.path.join(out_dir, "_archives"))
    return archive_account(spark, out_dir)


def _store_tables(spark: SparkSession, staged: DataFrame, unit_map: DataFrame, out_dir: str, parallel_tables: int) -> DataFrame:
    """Store each table raw and, if it has a rule, filtered; returns raw and filtered rows per archive and table."""
    store, layouts = DayStore(spark, out_dir), {}
    for row in staged.select("table_name", "header", "named_columns").distinct().collect():
        layouts.setdefault(row["table_name"], []).append(row)
    archives = staged.select("ARCHIVE").distinct()

    def add(table: str) -> DataFrame | None:
        path = os.path.join(out_dir, "raw", table)
        _store_raw(staged, table, layouts[table], path)
        return _filter_raw(store, table, layouts[table], path, archives, unit_map) if table in REPORT_TO_RULE else None

    with ThreadPoolExecutor(parallel_tables) as pool:
        kept = [counts for counts in pool.map(add, sorted(layouts)) if counts is not None]
    raw = staged.groupBy("ARCHIVE", "table_name").agg(F.count("*").alias("raw_rows"))
    filtered = spark.createDataFrame([], "ARCHIVE string, table_name string, filtered_rows bigint")
    for counts in kept:
        filtered = filtered.unionByName(counts)
    known = F.when(F.col("table_name").isin(list(REPORT_TO_RULE)), F.coalesce("filtered_rows", F.lit(0)))
    return raw.join(filtered, ["ARCHIVE", "table_name"], "left").withColumn("filtered_rows", known)


def renew_clearing_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compute the clearing points of the market dates that archives not covered yet touch; returns those of all dates."""
    store, history = DayStore(spark, out_dir), os.path.join(out_dir, "clearing_history")
    covered = os.path.join(out_dir, "_history")
    new = archive_record(spark, out_dir).where("not failed").select(F.col("ARCHIVE").alias(SOURCE)).distinct()
    if exists(spark, covered):
        new = new.join(spark.read.schema(f"{SOURCE} string").parquet(covered), SOURCE, "left_anti")
    plan = work_dir(spark, "archives_to_cover")
    new.write.parquet(plan)
    new = spark.read.schema(f"{SOURCE} string").parquet(plan)
    touched = None
    for name in ("bid_day_offer", "bid_per_offer", "intermittent_forecast", "unit_solution"):
        dates = store.stored(name).join(new, SOURCE, "left_semi").select("date")
        touched = dates if touched is None else touched.union(dates)
    # A unit gets its fuel with its first dispatch result, which changes the stacks of all dates with offers of that unit.
    units = store.units()
    first = units.join(new, SOURCE, "left_semi").select("DUID").distinct().join(units.join(new, SOURCE, "left_anti"), "DUID", "left_anti")
    touched = touched.union(store.stored("bid_per_offer").join(first, "DUID", "left_semi").select("date"))
    days = [row["date"] for row in touched.where("date is not null").distinct().collect()]
    if days:
        write_history(store, history, days)
    new.write.mode("append").parquet(covered)
    return read_history(spark, history)


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "report_archives")


def filter_landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Collect all landed archives in a new folder and account for each."""
    return collect_archives(spark, landed_archives(spark, folder), load_unit_map(read_raw(spark, folder, "unit_map")), work_dir(spark, "collection"))


def clearing_history_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Clearing point of every region and interval, from landed archives alone."""
    out = work_dir(spark, "collection")
    collect_archives(spark, landed_archives(spark, folder), load_unit_map(read_raw(spark, folder, "unit_map")), out)
    return renew_clearing_history(spark, out)


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of every CSV member of the landed archives."""
    return archive_lines(unpack_archives(landed_archives(spark, folder)))


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """CSV members and read errors of every landed archive."""
    return count_members(unpack_archives(landed_archives(spark, folder)))
