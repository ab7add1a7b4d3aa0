"""Incremental filter job: apply each table's rule to raw files not yet processed.

Layout under the output folder:
  <table>/FILE_NAME=<source file>/   filtered rows, one partition per source file
  _ledger/table_name=<t>/            processed files: FILE_NAME, rows_written
  _quarantine/table_name=<t>/        files that failed (for example a strict rule's missing column)
  _bad_rows/table_name=<t>/          per file and column, rows whose timestamp text was unreadable

A source file is one FILE_NAME value of one raw table. Each table is written
with dynamic partition overwrite, so a file that was half-written when a
previous run stopped is rewritten whole. Only files whose output holds at
least one row enter the ledger, and only after their rows are committed;
files with no surviving row are tried again on the next run. The rows of a
source file are gathered before they are written, however the raw table
spreads them over its data files.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.operators.rules import RULES, MissingColumnsError, apply_rule, bad_timestamp_counts
from bidlake.plans.market import MarketData
from bidlake.plans.sql_views import interval_ts_sql, ts_sql
from bidlake.plans.storage import work_dir, write_folders
from bidlake.sources.files import delete_own, exists
from bidlake.sources.tables import RAW_TABLES, table_path

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The processed-file ledger (empty when the job never ran)."""
    path = os.path.join(out_dir, "_ledger")
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select("table_name", "FILE_NAME", "rows_written")


BAD_ROWS = "table_name string, FILE_NAME string, column_name string, bad_rows bigint, null_source bigint"


def read_bad_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per raw table, file and timestamp source column: unreadable timestamps among the rows that runs kept."""
    path = os.path.join(out_dir, "_bad_rows")
    rows = spark.read.schema(BAD_ROWS).parquet(path) if exists(spark, path) else spark.createDataFrame([], BAD_ROWS)
    return rows.select("table_name", "FILE_NAME", "column_name", "bad_rows", "null_source")


def run_filtering(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    tables: list[str] | None = None,
    parallel_tables: int = 4,
) -> DataFrame:
    """Filter every raw table of `raw_dir` into `out_dir`, skipping files already in the ledger.

    `tables` restricts the run to some raw tables.
    Returns the ledger after the run.
    """
    md = MarketData(spark, raw_dir)
    names = [n for n in (tables or list(RAW_TABLES)) if exists(spark, table_path(spark, raw_dir, n))]
    # Tables are independent (each has its own output, ledger and side-output folders),
    # so their jobs run concurrently and share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_tables, len(names) or 1))) as pool:
        for future in [pool.submit(_filter_table, spark, md, out_dir, n) for n in names]:
            future.result()
    return read_ledger(spark, out_dir)


def _table_folder(out_dir: str, kind: str, name: str) -> str:
    """Per-table folder of a side output, laid out as a `table_name=` partition."""
    return os.path.join(out_dir, kind, f"table_name={name}")


def _filter_table(spark: SparkSession, md: MarketData, out_dir: str, name: str) -> None:
    """One table's share of a filter run: pick pending files, write them, then record them."""
    raw = md.raw(name)
    done = read_ledger(spark, out_dir).where(F.col("table_name") == name).select("FILE_NAME")
    # Fix the files of this run before any output or ledger changes.
    plan = os.path.join(out_dir, "_runs", uuid.uuid4().hex)
    raw.select("FILE_NAME").distinct().join(done, "FILE_NAME", "left_anti").write.parquet(plan)
    files = spark.read.schema("FILE_NAME string").parquet(plan)
    if not files.isEmpty():
        _filter_files(raw.join(files, "FILE_NAME", "left_semi"), files, md, out_dir, name)
    delete_own(spark, plan)


def _write_by_file(rows: DataFrame, path: str) -> None:
    """Write rows into a folder per source file; a file that is written again replaces its earlier rows."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("FILE_NAME").parquet(path)


def _filter_files(pending: DataFrame, files: DataFrame, md: MarketData, out_dir: str, name: str) -> None:
    """Write the kept rows and the bad-row counts of the pending files, then record the files."""
    rule = RULES[name]
    try:
        kept = apply_rule(pending, rule, unit_map=md.unit_map if rule.enrich else None, keep=("FILE_NAME",))
    except MissingColumnsError as err:
        _write_by_file(files.select("FILE_NAME", F.lit(str(err)).alias("reason")), _table_folder(out_dir, "_quarantine", name))
        return
    target = os.path.join(out_dir, name)
    write_folders(kept, target, ["FILE_NAME"], pending)
    bad = bad_timestamp_counts(pending, rule)
    if bad is not None:
        _write_by_file(bad.drop("table_name"), _table_folder(out_dir, "_bad_rows", name))
    # The schema is given, as there may be no file to take it from.
    written = md.spark.read.schema(kept.schema).parquet(target).join(files, "FILE_NAME", "left_semi")
    counts = written.groupBy("FILE_NAME").agg(F.count("*").alias("rows_written"))
    counts.write.mode("append").parquet(_table_folder(out_dir, "_ledger", name))



def filter_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One run of the filter job over every raw table, on an empty ledger; returns the ledger."""
    return run_filtering(spark, folder, work_dir(spark, "filtered"))


def filter_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Filter job stopped after the first table, then resumed; ledger with rows found in output."""
    out = work_dir(spark, "filtered_restart")
    tables = ["bid_per_offer", "unit_solution"]
    run_filtering(spark, folder, out, tables=tables[:1])
    ledger = run_filtering(spark, folder, out, tables=tables)
    in_output = reduce(
        DataFrame.unionByName,
        [
            spark.read.parquet(os.path.join(out, t))
            .groupBy("FILE_NAME")
            .agg(F.count(F.lit(1)).alias("rows_in_output"))
            .withColumn("table_name", F.lit(t))
            for t in tables
        ],
    )
    return ledger.join(in_output, ["table_name", "FILE_NAME"], "left").select(
        "table_name", "FILE_NAME", "rows_written", "rows_in_output"
    )


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable timestamps per raw table, file and source column, as a filter run stores them beside its tables."""
    out = work_dir(spark, "filtered")
    run_filtering(spark, folder, out)
    return read_bad_rows(spark, out)


def _count_sql(name: str, where: str = "") -> str:
    cond = f" WHERE {where}" if where else ""
    return f"SELECT '{name}' AS table_name, FILE_NAME, count(*) AS rows_written FROM {name}{cond} GROUP BY ALL"


_ENERGY_GEN = "BIDTYPE = 'ENERGY' AND DIRECTION = 'GEN'"

# Reference SQL (DuckDB, raw tables as views): the ledger after one run.
FILTER_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("bid_day_offer", _ENERGY_GEN),
        _count_sql("bid_per_offer", _ENERGY_GEN),
        _count_sql("scada_demand", "SCADA_TYPE = 'LOCL'"),
        _count_sql("intermittent_forecast"),
        _count_sql("unit_solution"),
        _count_sql("constraint_solution"),
        _count_sql("operational_demand"),
        _count_sql("rooftop_pv"),
        _count_sql("outage_detail"),
        _count_sql("dispatch_region"),
    ]
)

FILTER_RESTART_AFTER_STOP_SQL = (
    "SELECT table_name, FILE_NAME, rows_written, rows_written AS rows_in_output FROM ("
    + _count_sql("bid_per_offer", _ENERGY_GEN)
    + " UNION ALL "
    + _count_sql("unit_solution")
    + ")"
)



def _bad_sql(name: str, col: str, derived: str, where: str = "", null_counts: bool = True) -> str:
    cond = f"{where} AND " if where else ""
    bad = f"{derived} IS NULL" if null_counts else f"{col} IS NOT NULL AND {derived} IS NULL"
    return (
        f"SELECT '{name}' AS table_name, FILE_NAME, '{col}' AS column_name, count(*) AS bad_rows, "
        f"count(CASE WHEN {col} IS NULL OR trim(CAST({col} AS VARCHAR)) = '' THEN 1 END) AS null_source "
        f"FROM {name} WHERE {cond}{bad} GROUP BY ALL"
    )


QUARANTINE_BAD_ROWS_SQL = "\nUNION ALL\n".join(
    [
        _bad_sql("bid_day_offer", "SETTLEMENTDATE", ts_sql("SETTLEMENTDATE"), _ENERGY_GEN),
        _bad_sql("bid_per_offer", "INTERVAL_DATETIME", ts_sql("INTERVAL_DATETIME"), _ENERGY_GEN),
        _bad_sql("scada_demand", "RUN_DATETIME", ts_sql("RUN_DATETIME"), "SCADA_TYPE = 'LOCL'"),
        _bad_sql("intermittent_forecast", "INTERVAL_DATETIME", ts_sql("INTERVAL_DATETIME")),
        _bad_sql("unit_solution", "DISPATCHINTERVAL", interval_ts_sql("DISPATCHINTERVAL", 245)),
        _bad_sql("constraint_solution", "DISPATCHINTERVAL", interval_ts_sql("DISPATCHINTERVAL", 0)),
        _bad_sql("operational_demand", "INTERVAL_DATETIME", ts_sql("INTERVAL_DATETIME")),
        _bad_sql("rooftop_pv", "INTERVAL_DATETIME", ts_sql("INTERVAL_DATETIME")),
        _bad_sql("outage_detail", "ACTUAL_STARTTIME", ts_sql("ACTUAL_STARTTIME")),
        _bad_sql("outage_detail", "ACTUAL_ENDTIME", ts_sql("ACTUAL_ENDTIME"), null_counts=False),
        _bad_sql("dispatch_region", "SETTLEMENTDATE", ts_sql("SETTLEMENTDATE")),
    ]
)
