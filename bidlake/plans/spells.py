"""Spells: intervals in a row at which prices were high or a unit offered less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.functions.timecols import market_date
from bidlake.plans.market import MarketData
from bidlake.plans.offers import BANDS, binding_constraints, daily_band_prices, first_and_last_offers, regional_prices, regular_runs, total

# Regional price from which an interval is a spike, and below which offers are cheap.
SPIKE_PRICE = 300.0
INTERVAL_SECONDS = 300


def with_start_time(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` with `start_time`, the first timestamp of the spell each belongs to.

    A spell goes on while the next `timestamp` of the same `keys` is at most one interval later.
    """
    order = Window.partitionBy(*keys).orderBy("timestamp")
    before = F.lag("timestamp").over(order)
    goes_on = F.timestamp_diff("SECOND", before, F.col("timestamp")) <= INTERVAL_SECONDS
    marked = rows.withColumn("_begins", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("timestamp")))
    return marked.withColumn("start_time", F.last("_begins", ignorenulls=True).over(order)).drop("_begins")


def spike_events(prices: DataFrame, constraints: DataFrame, offers: DataFrame, band_prices: DataFrame) -> DataFrame:
    """One row per spell of high prices in a region: prices, binding constraints and cheap volume.

    `constraints` are binding ones. Cheap volume is what the region's units
    offered below the spike price, in their first and in their last offers;
    a spike without such offers counts 0.
    """
    high = regional_prices(prices).where((F.col("rrp") >= SPIKE_PRICE) & F.col("REGIONID").isNotNull())
    spikes = with_start_time(high, "REGIONID")
    at_spikes = offers.join(spikes.select("REGIONID", "timestamp"), ["REGIONID", "timestamp"], "left_semi")
    ends = first_and_last_offers(at_spikes, REGIONID=F.first("REGIONID")).withColumn("date", market_date("timestamp"))
    cheap = lambda end: F.sum(total(F.when(F.col(f"price{k}") < SPIKE_PRICE, F.col(f"{end}.mw{k}")) for k in BANDS))
    volume = ends.join(daily_band_prices(band_prices), ["DUID", "date"]).groupBy(F.col("last.REGIONID").alias("REGIONID"), "timestamp")
    volume = volume.agg(cheap("first").alias("first_cheap"), cheap("last").alias("last_cheap"))
    events = spikes.join(volume, ["REGIONID", "timestamp"], "left").groupBy("REGIONID", "start_time").agg(
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("spikes"),
        F.max("rrp").alias("max_rrp"),
        F.avg("rrp").alias("mean_rrp"),
        *(F.avg(F.coalesce(f"{end}_cheap", F.lit(0.0))).alias(f"{end}_cheap_mw") for end in ("first", "last")),
    )
    bound = spikes.join(constraints.select("CONSTRAINTID", "timestamp").distinct(), "timestamp").groupBy("REGIONID", "start_time")
    bound = bound.agg(F.count_distinct("CONSTRAINTID").alias("bound"))
    return events.join(bound, ["REGIONID", "start_time"], "left").select(
        "REGIONID", "start_time", "end_time", "spikes", "max_rrp", "mean_rrp",
        F.coalesce("bound", F.lit(0)).alias("binding_constraints"), "first_cheap_mw", "last_cheap_mw",
    )


def price_spike_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of high regional prices, with what may explain it."""
    market = MarketData(spark, folder)
    offers = market.filtered("bid_per_offer", keep=("OFFERDATETIME",))
    return spike_events(regular_runs(market, "dispatch_region"), binding_constraints(market), offers, market.filtered("bid_day_offer"))


def withdrawn_bands(offers: DataFrame) -> DataFrame:
    """Spells in which a unit's last offers hold less than half the usual MW of a band.

    Usual are the medians over all market dates at the same time of day, so a
    window holds one row per date.
    """
    last = first_and_last_offers(offers).select("DUID", "timestamp", "last.*")
    last = last.withColumn("mw", total(F.col(f"mw{k}") for k in BANDS))
    alike = Window.partitionBy("DUID", F.date_format("timestamp", "HH:mm:ss"))
    usual = last.select("*", F.median("mw").over(alike).alias("usual"), *(F.median(f"mw{k}").over(alike).alias(f"usual{k}") for k in BANDS))
    bands = F.array(*(F.struct(F.lit(k).alias("Band"), F.col(f"mw{k}").alias("band_mw"), F.col(f"usual{k}").alias("band_usual")) for k in BANDS))
    less = F.filter(bands, lambda band: band["band_mw"] < band["band_usual"] / 2)
    spells = with_start_time(usual.select("DUID", "timestamp", "mw", "usual", F.inline(less)), "DUID", "Band")
    return spells.groupBy("DUID", "Band", "start_time").agg(
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("intervals"),
        F.avg("band_usual").alias("usual_mw"),
        F.avg("band_mw").alias("offered_mw"),
        F.avg("usual").alias("usual_total"),
        F.avg("mw").alias("offered_total"),
    )


def band_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """When each unit offered far less in a price band than it usually does at that time of day."""
    return withdrawn_bands(MarketData(spark, folder).offers())
