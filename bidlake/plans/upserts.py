"""Tables kept up to date by merge as new files arrive.

Both tables store a mergeable summary per key, so a merge only reads the
stored table and the new rows, never the history of arrived files:

* chosen forecast per (DUID, timestamp): the group's highest priority P, its
  latest offer time O, and - among rows with both known - the lexicographic
  maximum L = (priority, offer time) with the best row at L (smallest ORIGIN,
  then smallest POE50, null last). Maxima and the best row at the maximum are
  associative, so merging summaries equals recomputing from all rows. A
  forecast is chosen when L = (P, O). Files that are merged are recorded, so
  that a later or resumed run merges only the others.
* unit lookup: per trimmed DUID the registration line with the smallest
  line number (first line wins).

The forecast summary is partitioned by market date and a merge rewrites only
the dates an arrival touches. The small unit lookup is rewritten whole: each
merge writes a new version folder and then points `current` at it by
rewriting a one-row marker, so readers never see a half-written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.columns import trimmed
from bidlake.functions.timecols import market_date
from bidlake.operators.enrich import load_unit_map
from bidlake.sources.files import delete_own, exists

FORECAST_KEYS = ("DUID", "timestamp")


def forecast_summary(fc: DataFrame) -> DataFrame:
    """Mergeable summary rows of filtered forecasts (timestamp not null); two partial aggregations."""
    rows = fc.where(F.col("timestamp").isNotNull())
    known = F.col("FORECAST_PRIORITY").isNotNull() & F.col("OFFERDATETIME").isNotNull()
    best = F.struct(
        F.col("ORIGIN"),
        F.col("FORECAST_POE50").isNull().alias("_poe_null"),
        F.col("FORECAST_POE50"),
    )
    pair = F.struct(F.col("FORECAST_PRIORITY").alias("p"), F.col("OFFERDATETIME").alias("o"))
    maxima = rows.groupBy(*FORECAST_KEYS).agg(F.max("FORECAST_PRIORITY").alias("P"), F.max("OFFERDATETIME").alias("O"))
    at_pair = rows.where(known).groupBy(*FORECAST_KEYS, pair.alias("L")).agg(F.min(best).alias("K"))
    top = at_pair.groupBy(*FORECAST_KEYS).agg(F.max("L").alias("L"), F.max_by("K", "L").alias("K"))
    return maxima.join(top, list(FORECAST_KEYS), "left").select(*FORECAST_KEYS, "P", "O", "L", "K")


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Associative merge of two forecast summaries."""
    per_pair = a.unionByName(b).groupBy(*FORECAST_KEYS, "L").agg(
        F.max("P").alias("P"), F.max("O").alias("O"), F.min("K").alias("K")
    )
    return per_pair.groupBy(*FORECAST_KEYS).agg(
        F.max("P").alias("P"), F.max("O").alias("O"), F.max("L").alias("L"), F.max_by("K", "L").alias("K")
    )


def _current(spark: SparkSession, table_dir: str) -> str | None:
    marker = os.path.join(table_dir, "_current")
    return spark.read.parquet(marker).first()["version"] if exists(spark, marker) else None


def _publish(spark: SparkSession, table_dir: str, df: DataFrame) -> str:
    version = os.path.join(table_dir, f"v-{uuid.uuid4().hex[:12]}")
    df.write.parquet(version)
    spark.createDataFrame([(version,)], "version string").write.mode("overwrite").parquet(os.path.join(table_dir, "_current"))
    return version


def upsert_forecasts(spark: SparkSession, table_dir: str, new_forecasts: DataFrame) -> DataFrame:
    """Merge newly arrived filtered forecasts into the stored summary; returns the chosen forecasts.

    The summary is stored partitioned by market date. A merge reads and
    rewrites only the dates the new rows touch: the merged dates are staged
    as a written table first (a table cannot be overwritten while it is
    read), then swapped in with dynamic partition overwrite.
    """
    state = os.path.join(table_dir, "state")
    # Market dates touched by this arrival: one value per day the rows cover.
    days = new_forecasts.where("timestamp is not null").select(market_date("timestamp").alias("d")).distinct()
    dates = [r[0] for r in days.collect()]
    if not dates:
        return chosen_forecasts(spark, table_dir)
    incoming = forecast_summary(new_forecasts)
    if exists(spark, state):
        stored = spark.read.parquet(state).where(F.col("date").isin(dates)).drop("date")
        merged = merge_summaries(stored, incoming)
    else:
        merged = incoming
    stage = os.path.join(table_dir, "_staging", uuid.uuid4().hex[:12])
    # Rows of a date are gathered first, so that not every task writes a file for every date.
    merged.withColumn("date", market_date("timestamp")).hint("rebalance", "date").write.partitionBy("date").parquet(stage)
    (
        spark.read.parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(state)
    )
    delete_own(spark, stage)
    return chosen_forecasts(spark, table_dir)


def merge_forecast_files(spark: SparkSession, table_dir: str, forecasts: DataFrame) -> DataFrame:
    """Merge all source files of filtered forecasts that are not merged yet, in one go; returns the chosen forecasts.

    Rows carry their FILE_NAME, and files arrive whole. They are recorded after
    the merge. As merging rows again changes nothing, a run that stopped
    part-way is repeated without harm.
    """
    record = os.path.join(table_dir, "_files")
    if exists(spark, record):
        forecasts = forecasts.join(spark.read.parquet(record), "FILE_NAME", "left_anti")
    files = forecasts.select("FILE_NAME").distinct()
    chosen = upsert_forecasts(spark, table_dir, forecasts.drop("FILE_NAME"))
    files.write.mode("append").parquet(record)
    return chosen


def chosen_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chosen forecast per (DUID, timestamp) from the stored summary."""
    state = spark.read.parquet(os.path.join(table_dir, "state"))
    return state.where((F.col("L")["p"] == F.col("P")) & (F.col("L")["o"] == F.col("O"))).select(
        *FORECAST_KEYS,
        F.col("K")["ORIGIN"].alias("ORIGIN"),
        F.col("P").alias("FORECAST_PRIORITY"),
        F.col("O").alias("OFFERDATETIME"),
        F.col("K")["FORECAST_POE50"].alias("FORECAST_POE50"),
    )


def upsert_unit_lines(spark: SparkSession, table_dir: str, new_lines: DataFrame) -> DataFrame:
    """Merge newly arrived registration lines (line_no, DUID, REGIONID, FuelType) into the lookup."""
    incoming = new_lines.select(
        trimmed("DUID").alias("DUID"), trimmed("REGIONID").alias("REGIONID"), trimmed("FuelType").alias("FuelType"), "line_no"
    )
    cur = _current(spark, table_dir)
    both = incoming if cur is None else spark.read.parquet(cur).unionByName(incoming)
    merged = load_unit_map(both).join(
        both.groupBy("DUID").agg(F.min("line_no").alias("line_no")), "DUID"
    )
    _publish(spark, table_dir, merged.select("line_no", "DUID", "REGIONID", "FuelType"))
    return spark.read.parquet(_current(spark, table_dir)).select("DUID", "REGIONID", "FuelType", "line_no")
