"""Filtered tables kept by market date, so that an analysis reads only the days it needs.

Layout of a store:
  tables/<table>/date=<market date>/FILE_NAME=<source file>/   filtered rows
  units/date=<market date>/FILE_NAME=<source file>/            units that dispatch results name
  _files/table_name=<table>/                                   source files stored so far
  _inputs/table_name=<table>/                                  data files read so far, with size and time of change
  _failed/table_name=<table>/                                  data files that could not be read, by run

A source file is one FILE_NAME value of one raw table; it arrives whole. Its
rows may belong to several market dates (late rows). Storing a file again
replaces exactly its own folders, so a run that stopped part-way is repeated
without harm, and files may come in any order.

Analyses open a store like a folder of raw tables: `open_market` tells them apart.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.timecols import market_date
from bidlake.operators.rules import RULES, MissingColumnsError, TableRule, apply_rule
from bidlake.plans.market import MarketData, ntz
from bidlake.plans.storage import work_dir, write_folders
from bidlake.sources.files import exists, list_files
from bidlake.sources.tables import RAW_TABLES, table_path

SOURCE = "FILE_NAME"
FILES = f"{SOURCE} string, rows bigint"
INPUTS = "path string, bytes bigint, changed bigint"
# Columns that row filters test.
TESTED = ("BIDTYPE", "DIRECTION", "SCADA_TYPE")


def stored_fields(rule: TableRule) -> str:
    """Schema of a stored table: all columns of its rule, then its source file and market date."""
    wanted = [f"`{w.name}` {w.dtype}" for w in rule.wanted] + [f"`{t.out}` timestamp_ntz" for t in rule.timestamps]
    return ", ".join([*wanted, "date date", f"{SOURCE} string"])


def stored_rows(raw: DataFrame, rule: TableRule, unit_map: DataFrame) -> DataFrame:
    """The rule's rows with all of its columns, null where the raw table lacks one, and their market date."""
    if not rule.strict:
        spellings = [name for w in rule.wanted if not set(w.candidates()) & set(raw.columns) for name in w.candidates()[:1]]
        lacking = {*spellings, *(t.source for t in rule.timestamps), *(TESTED if rule.predicate else ())} - set(raw.columns)
        raw = raw.select("*", *(F.lit(None).cast("string").alias(name) for name in sorted(lacking)))
    rows = apply_rule(raw, rule, unit_map=unit_map if rule.enrich else None, keep=(SOURCE,))
    return rows.withColumn("date", market_date(rule.timestamps[0].out))


class DayStore(MarketData):
    """The filtered tables of a store, with the same methods as those of a folder of raw tables."""

    def path(self, name: str) -> str:
        return os.path.join(self.folder, "tables", name)

    def stored(self, name: str) -> DataFrame:
        """All stored rows of table `name`, with `date` and FILE_NAME."""
        fields = stored_fields(RULES[name])
        if not exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).parquet(self.path(name))

    def filtered(self, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
        return self.stored(name).select(*RULES[name].output_columns, *keep)

    def in_window(self, name: str, start: dt.datetime, end: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
        days = F.col("date").between(F.lit(start.date()), F.lit((end - dt.timedelta(microseconds=1)).date()))
        inside = (F.col("timestamp") >= ntz(start)) & (F.col("timestamp") < ntz(end))
        return self.stored(name).where(days & inside).select(*RULES[name].output_columns, *keep)

    def on_days(self, name: str, days: list[dt.date]) -> DataFrame:
        return self.stored(name).where(F.col("date").isin(days)).select(*RULES[name].output_columns)

    def units(self) -> DataFrame:
        """Units that dispatch results name, per date and source file."""
        fields, path = f"DUID string, FuelType string, date date, {SOURCE} string", os.path.join(self.folder, "units")
        return self.spark.read.schema(fields).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], fields)

    def fuels(self) -> DataFrame:
        return self.units().select("DUID", "FuelType").distinct()

    def date_bounds(self) -> DataFrame:
        days = self.stored("bid_day_offer").select(F.col("date").cast("timestamp_ntz").alias("day"))
        return days.agg(F.min("day").alias("min_date"), F.max("day").alias("max_date"))

    def store(self, name: str, raw: DataFrame, unit_map: DataFrame) -> None:
        """Filter raw rows, which carry their FILE_NAME, and store them."""
        write_folders(stored_rows(raw, RULES[name], unit_map), self.path(name), ["date", SOURCE], raw)
        if name == "unit_solution":
            new = self.stored(name).join(raw.select(SOURCE).distinct(), SOURCE, "left_semi")
            write_folders(new.select("DUID", "FuelType", "date", SOURCE).distinct(), os.path.join(self.folder, "units"), ["date", SOURCE], raw)


def open_market(spark: SparkSession, folder: str) -> MarketData:
    """The market tables of `folder`: a store of filtered tables or a folder of raw ones."""
    return DayStore(spark, folder) if exists(spark, os.path.join(folder, "tables")) else MarketData(spark, folder)


def _record(spark: SparkSession, store: str, kind: str, name: str, fields: str) -> DataFrame:
    path = os.path.join(store, kind, f"table_name={name}")
    return spark.read.schema(fields).parquet(path) if exists(spark, path) else spark.createDataFrame([], fields)


def _append(rows: DataFrame, store: str, kind: str, name: str) -> None:
    rows.write.mode("append").parquet(os.path.join(store, kind, f"table_name={name}"))


def readable(spark: SparkSession, paths: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """Part data files into those that can be read to the end and those that can't, with the reason.

    All are tried at once, and halves of them again only after a failure.
    """
    try:
        spark.read.parquet(*paths).write.format("noop").mode("overwrite").save()
        return paths, []
    except (PySparkException, Py4JJavaError) as err:
        if len(paths) == 1:
            return [], [(paths[0], str(err).split("\n")[0][:500])]
    middle = len(paths) // 2
    (good, bad), (more_good, more_bad) = readable(spark, paths[:middle]), readable(spark, paths[middle:])
    return good + more_good, bad + more_bad


def _store_table(spark: SparkSession, raw_dir: str, store: DayStore, name: str, unit_map: DataFrame) -> None:
    """Store the source files of one raw table that are new."""
    table = table_path(spark, raw_dir, name)
    seen = {tuple(row) for row in _record(spark, store.folder, "_inputs", name, INPUTS).collect()}
    new = [found for found in list_files(spark, table) if found not in seen]
    paths = [path for path, _, _ in new]
    if not paths:
        return
    # Folder names such as `day=1` are columns, unless the table is a single file.
    reader = spark.read if len(paths) == 1 and paths[0].endswith(table) else spark.read.option("basePath", table)

    def add(paths: list[str]) -> None:
        rows = reader.parquet(*paths)
        done = _record(spark, store.folder, "_files", name, FILES)
        files = rows.select(SOURCE).distinct().join(done, SOURCE, "left_anti")
        # Fixed before anything is stored, so that later steps see the same files.
        plan = work_dir(spark, "files_to_store")
        files.write.parquet(plan)
        files = spark.read.schema(f"{SOURCE} string").parquet(plan)
        if not files.isEmpty():
            store.store(name, rows.join(files, SOURCE, "left_semi"), unit_map)
            counts = store.stored(name).groupBy(SOURCE).agg(F.count("*").alias("rows"))
            _append(files.join(counts, SOURCE, "left").select(SOURCE, F.coalesce("rows", F.lit(0)).alias("rows")), store.folder, "_files", name)

    bad: list[tuple[str, str]] = []
    try:
        add(paths)
    except MissingColumnsError as err:
        bad = [(path, str(err)) for path in paths]
    except (PySparkException, Py4JJavaError):
        paths, bad = readable(spark, paths)
        if not bad:
            raise
        if paths:
            add(paths)
    if bad:
        _append(spark.createDataFrame(bad, "path string, reason string"), store.folder, "_failed", name)
    failed = {path for path, _ in bad}
    read = [found for found in new if found[0] not in failed]
    if read:
        _append(spark.createDataFrame(read, INPUTS), store.folder, "_inputs", name)


def store_market_days(spark: SparkSession, raw_dir: str, store_dir: str, tables: list[str] | None = None, parallel_tables: int = 4) -> DataFrame:
    """Bring the store up to date with the raw tables of `raw_dir`; returns what it holds per table and market date.

    A run opens only data files that are new or changed, and stores only source
    files that are not stored yet. Data files that can't be read are recorded,
    the others are stored, and the next run tries the failed ones again.
    """
    store, unit_map = DayStore(spark, store_dir), MarketData(spark, raw_dir).unit_map
    names = [name for name in tables or RAW_TABLES if exists(spark, table_path(spark, raw_dir, name))]
    with ThreadPoolExecutor(parallel_tables) as pool:
        for done in [pool.submit(_store_table, spark, raw_dir, store, name, unit_map) for name in names]:
            done.result()
    return stored_days(store, names)


def stored_days(store: DayStore, names: list[str]) -> DataFrame:
    """Rows and source files per table and market date; rows without a readable time have a null date."""
    parts = [
        store.stored(name).groupBy(F.lit(name).alias("table_name"), "date").agg(F.count("*").alias("rows"), F.count_distinct(SOURCE).alias("files"))
        for name in names
    ]
    out = store.spark.createDataFrame([], "table_name string, date date, rows bigint, files bigint")
    for part in parts:
        out = out.unionByName(part)
    return out


def market_day_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store every raw table of `folder` by market date, in a new store."""
    return store_market_days(spark, folder, work_dir(spark, "market_days"))
