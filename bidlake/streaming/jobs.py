"""Streaming jobs over raw report files.

Each job reads a raw table as a stream of Parquet files, applies the same
table rule as the batch filter (with the unit lookup as its static side), and runs with `availableNow`: it processes every
file present, then stops. The checkpoint records processed files and
aggregation state, so a restart continues where the last run ended without
re-reading a file or double counting a row.

Half-hourly aggregates keep one state row per (region, half hour) - bounded by
the time span, not by the data volume - and emit the complete result each
micro-batch, which replaces the output table. Late and revised rows are
therefore always included, as no watermark drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.columns import band_columns
from bidlake.operators.rules import RULES, apply_rule
from bidlake.plans.market import MarketData
from bidlake.plans.sql_views import nn, with_views
from bidlake.plans.storage import work_dir
from bidlake.sources.tables import table_path

SOLAR = "Solar - Solar"
WIND = "Wind - Wind"


def raw_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table `name` of a dataset folder as a stream of its Parquet files."""
    path = table_path(spark, folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    # A single-file table: stream the folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def filtered_stream(spark: SparkSession, folder: str, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    rule = RULES[name]
    md = MarketData(spark, folder)
    raw = raw_stream(spark, folder, name)
    if rule.enrich:
        return apply_rule(raw, rule, unit_map=md.unit_map, keep=keep)
    return apply_rule(raw, rule, keep=keep)


def run_available_now(query_builder, checkpoint: str) -> None:
    """Start a streaming write with the availableNow trigger and wait until it has drained its input."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_filter(spark: SparkSession, folder: str, name: str, out_dir: str, checkpoint: str) -> None:
    """Filter raw table `name` as a file stream into Parquet (exactly-once file sink)."""
    stream = filtered_stream(spark, folder, name, keep=("FILE_NAME",))
    run_available_now(stream.writeStream.format("parquet").option("path", out_dir), checkpoint)


def stream_filter_available_now(spark: SparkSession, folder: str) -> DataFrame:
    """Availability-offer filter as a restartable file stream; output summarised per source file."""
    base = work_dir(spark, "stream_filter")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    stream_filter(spark, folder, "bid_per_offer", out, ckpt)
    # A second run resumes from the checkpoint: files already done are skipped.
    stream_filter(spark, folder, "bid_per_offer", out, ckpt)
    rows = spark.read.parquet(out)
    bands = [n for n, _ in band_columns(rows, "BANDAVAIL")]
    mw = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in bands), F.lit(0.0))
    return rows.groupBy("FILE_NAME").agg(F.count(F.lit(1)).alias("rows"), F.sum(mw).alias("mw"))


def _complete_to_table(agg: DataFrame, out_dir: str, checkpoint: str) -> None:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    run_available_now(agg.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def _half_hour(ts: str = "timestamp"):
    return F.window(F.col(ts), "30 minutes")


def stream_operational_demand_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hourly mean operational demand per region, maintained as demand rows stream in."""
    base = work_dir(spark, "stream_demand")
    rows = filtered_stream(spark, folder, "operational_demand").where(F.col("timestamp").isNotNull())
    agg = rows.groupBy("REGIONID", _half_hour().alias("w")).agg(
        F.avg("OPERATIONAL_DEMAND").alias("Demand"), F.count(F.lit(1)).alias("n")
    )
    out = os.path.join(base, "out")
    _complete_to_table(agg, out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select(
        "REGIONID", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "Demand", "n"
    )


def stream_renewable_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hourly cleared wind and solar MW per region, maintained as dispatch results stream in."""
    base = work_dir(spark, "stream_renewables")
    rows = filtered_stream(spark, folder, "unit_solution").where(
        F.col("timestamp").isNotNull() & F.col("FuelType").isin(SOLAR, WIND)
    )
    mw = F.col("TOTALCLEARED")
    agg = rows.groupBy("REGIONID", _half_hour().alias("w")).agg(
        F.coalesce(F.sum(mw), F.lit(0.0)).alias("Renewable_MW"),
        F.coalesce(F.sum(F.when(F.col("FuelType") == SOLAR, mw)), F.lit(0.0)).alias("solar"),
        F.coalesce(F.sum(F.when(F.col("FuelType") == WIND, mw)), F.lit(0.0)).alias("wind"),
    )
    out = os.path.join(base, "out")
    _complete_to_table(agg, out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select(
        "REGIONID", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "Renewable_MW", "solar", "wind"
    )


# A dispatch price of this level ($/MWh) or more is a spike.
SPIKE_PRICE = 300.0


def stream_rrp_window_stats(spark: SparkSession, folder: str, spike_price: float = SPIKE_PRICE) -> DataFrame:
    """Half-hourly regional price statistics from streamed dispatch results, with the number of price spikes."""
    base = work_dir(spark, "stream_rrp")
    rows = filtered_stream(spark, folder, "dispatch_region").where(F.col("timestamp").isNotNull() & F.col("RRP").isNotNull())
    agg = rows.groupBy("REGIONID", _half_hour().alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("RRP").alias("mean_rrp"),
        F.max("RRP").alias("max_rrp"),
        F.min("RRP").alias("min_rrp"),
        F.count_if(F.col("RRP") >= spike_price).alias("spikes"),
    )
    out = os.path.join(base, "out")
    _complete_to_table(agg, out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select(
        "REGIONID",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        "n",
        "mean_rrp",
        "max_rrp",
        "min_rrp",
        "spikes",
    )


# Reference SQL (DuckDB, raw tables as views): the final state after the streams drained.

_BIN = "(timestamp - to_minutes((hour(timestamp) * 60 + minute(timestamp)) % 30) - to_seconds(second(timestamp)))"

STREAM_FILTER_AVAILABLE_NOW_SQL = f"""SELECT FILE_NAME, count(*) AS rows,
       sum({" + ".join(f"coalesce({nn(f'BANDAVAIL{k}')}, 0)" for k in range(1, 11))}) AS mw
FROM bid_per_offer WHERE BIDTYPE = 'ENERGY' AND DIRECTION = 'GEN' GROUP BY ALL"""

STREAM_OPERATIONAL_DEMAND_BINS_SQL = with_views("operational_demand") + f"""SELECT REGIONID, {_BIN} AS window_start,
       avg(OPERATIONAL_DEMAND) AS Demand, count(*) AS n
FROM f_operational_demand WHERE timestamp IS NOT NULL GROUP BY ALL"""

STREAM_RENEWABLE_BINS_SQL = with_views("unit_solution") + f"""SELECT REGIONID, {_BIN} AS window_start,
       coalesce(sum(TOTALCLEARED), 0) AS Renewable_MW,
       coalesce(sum(CASE WHEN FuelType = 'Solar - Solar' THEN TOTALCLEARED END), 0) AS solar,
       coalesce(sum(CASE WHEN FuelType = 'Wind - Wind' THEN TOTALCLEARED END), 0) AS wind
FROM f_unit_solution WHERE timestamp IS NOT NULL AND FuelType IN ('Solar - Solar', 'Wind - Wind') GROUP BY ALL"""
