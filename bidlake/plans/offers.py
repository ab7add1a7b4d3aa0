"""What units earned and held back, and how rebids changed what they offered."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.timecols import market_date, parse_market_ts
from bidlake.plans.market import MarketData

BANDS = range(1, 11)


def first_and_last_offers(offers: DataFrame, **more: Column) -> DataFrame:
    """The MW of each band in the `first` and the `last` offer of every (DUID, timestamp), and whether it was `rebid`.

    Offers have a readable OFFERDATETIME no later than their interval. Rows of
    one offer time are averaged, and a band without a value is 0. `more` names
    further aggregates over the rows of one offer, to stand beside the bands.
    """
    timed = offers.withColumn("offered", parse_market_ts("OFFERDATETIME")).where("timestamp is not null and offered <= timestamp")
    bands = {f"mw{k}": F.coalesce(F.avg(f"BANDAVAIL{k}"), F.lit(0.0)) for k in BANDS} | more
    versions = timed.groupBy("DUID", "timestamp", "offered").agg(*(value.alias(name) for name, value in bands.items()))
    offer = F.struct(*bands)
    return versions.groupBy("DUID", "timestamp").agg(
        (F.min("offered") < F.max("offered")).alias("rebid"), F.min_by(offer, "offered").alias("first"), F.max_by(offer, "offered").alias("last")
    )


def daily_band_prices(prices: DataFrame, **more: Column) -> DataFrame:
    """Mean price of each band (`price1` to `price10`) per unit and market date, null if it has none."""
    means = {f"price{k}": F.avg(f"PRICEBAND{k}") for k in BANDS} | more
    daily = prices.where("timestamp is not null").groupBy("DUID", market_date("timestamp").alias("date"))
    return daily.agg(*(value.alias(name) for name, value in means.items()))


def total(values: Iterable[Column]) -> Column:
    """Sum of columns, of which missing ones count 0."""
    return reduce(Column.__add__, [F.coalesce(value, F.lit(0.0)) for value in values])


def price_shift(offers: DataFrame, prices: DataFrame) -> DataFrame:
    """Per unit and market date: mean volume and price of the first offers against the last ones, over rebid intervals.

    `prices` are daily offers. Bands without a price that day are left out.
    """
    rebid = first_and_last_offers(offers).where("rebid").groupBy("DUID", market_date("timestamp").alias("date"))
    sums = rebid.agg(F.count("*").alias("intervals"), *(F.sum(f"{end}.mw{k}").alias(f"{end}{k}") for end in ("first", "last") for k in BANDS))
    priced = sums.join(daily_band_prices(prices), ["DUID", "date"], "left")
    out = {}
    for end in ("first", "last"):
        volume = total(F.when(F.col(f"price{k}").isNotNull(), F.col(f"{end}{k}")) for k in BANDS)
        out[f"{end}_mw"] = volume / F.col("intervals")
        out[f"{end}_price"] = F.try_divide(total(F.col(f"price{k}") * F.col(f"{end}{k}") for k in BANDS), volume)
    return priced.select("DUID", "date", "intervals", *(out[name].alias(name) for name in ("first_mw", "last_mw", "first_price", "last_price")))


def rebid_price_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How rebids moved each unit's volume and price, per market date."""
    market = MarketData(spark, folder)
    return price_shift(market.offers(), market.filtered("bid_day_offer"))


def unit_output(output: DataFrame, **more: Column) -> DataFrame:
    """Mean `mw` of each unit and interval, so that repeated rows count once, with its region and fuel."""
    means = {"mw": F.avg("TOTALCLEARED"), "FuelType": F.first("FuelType")} | more
    timed = output.where("timestamp is not null")
    return timed.groupBy("DUID", "REGIONID", "timestamp").agg(*(value.alias(name) for name, value in means.items()))


def regional_prices(prices: DataFrame) -> DataFrame:
    """Mean `rrp` of each region and interval that has one."""
    return prices.where("timestamp is not null").groupBy("REGIONID", "timestamp").agg(F.avg("RRP").alias("rrp")).where("rrp is not null")


def daily_revenue(output: DataFrame, prices: DataFrame) -> DataFrame:
    """What each unit earned per market date at its region's price, and the price it captured.

    Rows are averaged per unit or region and interval, so repeated ones count
    once. Intervals last five minutes; those without output or price are left out.
    """
    both = unit_output(output).where("mw is not null and REGIONID is not null").join(regional_prices(prices), ["REGIONID", "timestamp"])
    generated = F.sum(F.when(F.col("mw") > 0, F.col("mw")))
    return both.groupBy("DUID", market_date("timestamp").alias("date"), "REGIONID", "FuelType").agg(
        F.count("*").alias("intervals"),
        F.coalesce(generated / 12, F.lit(0.0)).alias("generated_mwh"),
        (F.sum(F.col("mw") * F.col("rrp")) / 12).alias("revenue"),
        (F.sum(F.when(F.col("mw") > 0, F.col("mw") * F.col("rrp"))) / generated).alias("capture_price"),
        F.avg("rrp").alias("mean_price"),
    )


def regular_runs(market: MarketData, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filtered rows of a dispatch table without those of intervention runs."""
    return market.filtered(name, keep=("INTERVENTION", *keep)).where("INTERVENTION = 0")


def unit_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Energy, revenue and captured price of every unit per market date, without intervention runs."""
    market = MarketData(spark, folder)
    return daily_revenue(regular_runs(market, "unit_solution"), regular_runs(market, "dispatch_region"))


def curtailed_energy(output: DataFrame, prices: DataFrame, binding: DataFrame) -> DataFrame:
    """Energy that wind and solar units could have made but did not, per market date.

    `binding` holds the (DUID, timestamp) at which a network constraint on the
    unit bound. The parts at negative prices and under constraints may overlap.
    """
    weather = output.where(F.col("FuelType").isin("Solar - Solar", "Wind - Wind"))
    made = unit_output(weather, available=F.avg("AVAILABILITY")).where("mw is not null and available is not null")
    seen = made.join(regional_prices(prices), ["REGIONID", "timestamp"], "left")
    seen = seen.join(binding.select("DUID", "timestamp", F.lit(True).alias("bound")).distinct(), ["DUID", "timestamp"], "left")
    held = F.greatest(F.col("available") - F.col("mw"), F.lit(0.0))
    energy = lambda mw: F.coalesce(F.sum(mw), F.lit(0.0)) / 12
    return seen.groupBy("DUID", market_date("timestamp").alias("date"), "REGIONID", "FuelType").agg(
        F.count("*").alias("intervals"),
        energy(F.col("available")).alias("available_mwh"),
        energy(held).alias("held_mwh"),
        energy(F.when(F.col("rrp") < 0, held)).alias("negative_price_mwh"),
        energy(F.when(F.col("bound"), held)).alias("constrained_mwh"),
    )


def binding_constraints(market: MarketData) -> DataFrame:
    """Rows of constraints with a shadow price, at the `timestamp` of their settlement."""
    rows = regular_runs(market, "constraint_solution", keep=("SETTLEMENTDATE",)).where("MARGINALVALUE != 0")
    return rows.withColumn("timestamp", parse_market_ts("SETTLEMENTDATE")).where("timestamp is not null")


def renewable_curtailment(spark: SparkSession, folder: str) -> DataFrame:
    """Wind and solar energy held back per unit and market date, and how much of it at negative prices or under constraints."""
    market = MarketData(spark, folder)
    binding = binding_constraints(market).where("DUID is not null")
    return curtailed_energy(regular_runs(market, "unit_solution"), regular_runs(market, "dispatch_region"), binding)
