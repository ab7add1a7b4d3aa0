"""Daily bid metrics of one region over a date range, and their time-of-day profiles.

Series (each a lazy DataFrame over the closed window [S 00:00:00, E 23:59:59]):
  daily offer price, availability per 5-minute interval, regional price,
  half-hourly renewable generation (total / solar / wind), half-hourly
  operational demand, residual demand, and forecast-trimmed availability.
Half-hourly values floor the timestamp to 30 minutes. Renewable generation
sums the 5-minute cleared values of a half hour (six per unit), while demand
is a mean, as the report defines them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.columns import band_columns
from bidlake.functions.timecols import floor_minutes, market_date, time_of_day_label
from bidlake.operators.cap import cap_top_band_wide
from bidlake.operators.forecast import best_forecast, effective_max
from bidlake.plans.market import MarketData, closed_range, to_date
from bidlake.plans.sql_views import BEST_FORECAST_CTE, CAPPED_CTE, FIRST_DAY_CTE, effective_cte, season_sql, with_views

SOLAR = "Solar - Solar"
WIND = "Wind - Wind"
BIN_MINUTES = 30


class Season:
    """Parameters of one report: region R and the closed date range S..E."""

    def __init__(self, spark: SparkSession, folder: str, region: str | None = None, start=None, end=None):
        self.md = MarketData(spark, folder)
        self.region = region or self.md.first_region()
        if start is None or end is None:
            bounds = self.md.covered_days()
            start = start if start is not None else (bounds[0] if bounds else "1970-01-01")
            end = end if end is not None else (bounds[1] if bounds else "1970-01-01")
        self.start, self.end = closed_range(to_date(start), to_date(end))

    def rows(self, name: str) -> DataFrame:
        """Filtered rows of table `name` in the region and the closed window."""
        rows = self.md.in_window(name, self.start, self.end + dt.timedelta(seconds=1))
        return rows.where(F.col("REGIONID") == self.region)

    def daily_offer_price(self) -> DataFrame:
        """Mean of all known band prices of the region's offers, per day (wide sums, no unpivot)."""
        bids = self.rows("bid_day_offer")
        bands = [n for n, _ in band_columns(bids, "PRICEBAND")]
        total = reduce(lambda a, b: a + b, [F.coalesce(F.col(n), F.lit(0.0)) for n in bands])
        known = reduce(lambda a, b: a + b, [F.col(n).isNotNull().cast("long") for n in bands])
        return bids.groupBy(market_date("timestamp").alias("date")).agg(
            (F.sum(total) / F.nullif(F.sum(known), F.lit(0))).alias("Price")
        )

    def availability_curve(self, bin_minutes: int | None = None) -> DataFrame:
        """Total offered MW of the region per 5-minute interval, all offer versions.

        With `bin_minutes` (for example 30), the interval totals are averaged
        per bin instead, keeping the MW level of one interval.
        """
        bids = self.rows("bid_per_offer")
        bands = [n for n, _ in band_columns(bids, "BANDAVAIL")]
        total = reduce(lambda a, b: a + b, [F.coalesce(F.col(n), F.lit(0.0)) for n in bands])
        per_interval = bids.groupBy("timestamp").agg(F.sum(total).alias("Avail_MW"))
        if bin_minutes:
            ts = floor_minutes("timestamp", bin_minutes)
            return per_interval.groupBy(market_date(ts).alias("date"), ts.alias("ts")).agg(F.avg("Avail_MW").alias("Avail_MW"))
        return per_interval.select(market_date("timestamp").alias("date"), F.col("timestamp").alias("ts"), "Avail_MW")

    def rrp_curve(self) -> DataFrame:
        """Regional price per dispatch interval, unaggregated."""
        rows = self.rows("dispatch_region")
        return rows.select(market_date("timestamp").alias("date"), F.col("timestamp").alias("ts"), "RRP")

    def renewable_split(self, agg: str = "sum") -> DataFrame:
        """Half-hourly cleared wind + solar MW, in total and per fuel, in one conditional aggregate.

        `agg="sum"` sums the 5-minute values of the half hour (the report's
        definition); `agg="mean"` averages the half hour's 5-minute totals,
        which puts renewables on the same MW scale as mean demand.
        """
        units = self.rows("unit_solution").where(F.col("FuelType").isin(SOLAR, WIND))
        ts = floor_minutes("timestamp", BIN_MINUTES)
        mw = F.col("TOTALCLEARED")
        if agg == "mean":
            per_interval = units.groupBy("timestamp").agg(
                F.coalesce(F.sum(mw), F.lit(0.0)).alias("_all"),
                F.coalesce(F.sum(F.when(F.col("FuelType") == SOLAR, mw)), F.lit(0.0)).alias("_solar"),
                F.coalesce(F.sum(F.when(F.col("FuelType") == WIND, mw)), F.lit(0.0)).alias("_wind"),
            )
            return per_interval.groupBy(market_date(ts).alias("date"), ts.alias("ts")).agg(
                F.avg("_all").alias("Renewable_MW"), F.avg("_solar").alias("solar"), F.avg("_wind").alias("wind")
            )
        return units.groupBy(market_date(ts).alias("date"), ts.alias("ts")).agg(
            F.coalesce(F.sum(mw), F.lit(0.0)).alias("Renewable_MW"),
            F.coalesce(F.sum(F.when(F.col("FuelType") == SOLAR, mw)), F.lit(0.0)).alias("solar"),
            F.coalesce(F.sum(F.when(F.col("FuelType") == WIND, mw)), F.lit(0.0)).alias("wind"),
        )

    def operational_demand(self) -> DataFrame:
        """Half-hourly mean operational demand."""
        rows = self.rows("operational_demand")
        ts = floor_minutes("timestamp", BIN_MINUTES)
        return rows.groupBy(market_date(ts).alias("date"), ts.alias("ts")).agg(F.avg("OPERATIONAL_DEMAND").alias("Demand"))

    def residual_demand(self) -> DataFrame:
        """Demand minus renewables for half hours present in both series."""
        joined = self.operational_demand().join(self.renewable_split(), ["date", "ts"], "inner")
        return joined.select(
            "date", "ts", "Demand", "Renewable_MW", "solar", "wind", (F.col("Demand") - F.col("Renewable_MW")).alias("Residual")
        )

    def trimmed_availability(self) -> DataFrame:
        """Half-hourly offered MW after lowering offers to the forecast and capping the top band."""
        bids = self.rows("bid_per_offer")
        fc = self.md.in_window("intermittent_forecast", self.start, self.end + dt.timedelta(seconds=1))
        chosen = best_forecast(fc).select("DUID", "timestamp", "FORECAST_POE50")
        eff = bids.join(chosen, ["DUID", "timestamp"], "left").withColumn(
            "effective_maxavail", effective_max(F.col("FORECAST_POE50"), F.col("MAXAVAIL"))
        )
        capped = cap_top_band_wide(eff, out_stem="_capped")
        # Sum the capped bands on the wide rows: no unpivot needed for a total.
        row_mw = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"_capped{k}"), F.lit(0.0)) for k in range(1, 11)])
        ts = floor_minutes("timestamp", BIN_MINUTES)
        return capped.groupBy(market_date(ts).alias("date"), ts.alias("ts")).agg(
            F.coalesce(F.sum(row_mw), F.lit(0.0)).alias("MW")
        )


def tod_profile(series: DataFrame, ts: str, value: str) -> DataFrame:
    """Mean of `value` by time of day over a series, and the number `n` of its values; nulls are left out of both."""
    return series.groupBy(time_of_day_label(ts).alias("tod")).agg(F.avg(value).alias("value"), F.count(value).alias("n"))


def daily_offer_price(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Mean energy offer price per day of one region."""
    return Season(spark, folder, region, start, end).daily_offer_price()


def availability_curve(
    spark: SparkSession, folder: str, region=None, start=None, end=None, bin_minutes: int | None = None
) -> DataFrame:
    """Total offered availability of one region per 5-minute interval (or averaged per bin)."""
    return Season(spark, folder, region, start, end).availability_curve(bin_minutes)


def rrp_curve(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Regional price per dispatch interval of one region."""
    return Season(spark, folder, region, start, end).rrp_curve()


def renewable_generation_split(
    spark: SparkSession, folder: str, region=None, start=None, end=None, agg: str = "sum"
) -> DataFrame:
    """Half-hourly cleared wind and solar generation of one region."""
    return Season(spark, folder, region, start, end).renewable_split(agg)


def operational_demand_bins(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Half-hourly mean operational demand of one region."""
    return Season(spark, folder, region, start, end).operational_demand()


def residual_demand(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Half-hourly residual demand of one region."""
    return Season(spark, folder, region, start, end).residual_demand()


def trimmed_availability(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Half-hourly forecast-trimmed offered availability of one region."""
    return Season(spark, folder, region, start, end).trimmed_availability()


def tod_profile_availability(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Average daily shape of offered availability (5-minute resolution)."""
    return tod_profile(Season(spark, folder, region, start, end).availability_curve(), "ts", "Avail_MW")


def tod_profile_rrp(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Average daily shape of regional price (5-minute resolution)."""
    return tod_profile(Season(spark, folder, region, start, end).rrp_curve(), "ts", "RRP")


def tod_profile_renewables(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Average daily shape of cleared wind + solar generation (half-hourly)."""
    return tod_profile(Season(spark, folder, region, start, end).renewable_split(), "ts", "Renewable_MW")


def tod_profile_demand(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Average daily shape of operational demand (half-hourly)."""
    return tod_profile(Season(spark, folder, region, start, end).operational_demand(), "ts", "Demand")


def tod_profile_residual(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Average daily shape of residual demand (half-hourly)."""
    return tod_profile(Season(spark, folder, region, start, end).residual_demand(), "ts", "Residual")


def daily_bid_metrics(spark: SparkSession, folder: str, region=None, start=None, end=None) -> DataFrame:
    """Every series of the daily bid-metrics report as one long (series, date, ts, value) table.

    Renewables feed three series and the residual join; the planner reuses
    the one renewables exchange, so each filtered table is scanned once.
    """
    s = Season(spark, folder, region, start, end)
    renew = s.renewable_split()
    demand = s.operational_demand()
    residual = demand.join(renew, ["date", "ts"], "inner").select(
        "date", "ts", (F.col("Demand") - F.col("Renewable_MW")).alias("value")
    )
    price = s.daily_offer_price()
    parts = [
        price.select(F.lit("price").alias("series"), "date", F.col("date").cast("timestamp_ntz").alias("ts"), F.col("Price").alias("value")),
        s.availability_curve().select(F.lit("availability").alias("series"), "date", "ts", F.col("Avail_MW").alias("value")),
        s.rrp_curve().select(F.lit("rrp").alias("series"), "date", "ts", F.col("RRP").alias("value")),
        renew.select(F.lit("renewable").alias("series"), "date", "ts", F.col("Renewable_MW").alias("value")),
        renew.select(F.lit("solar").alias("series"), "date", "ts", F.col("solar").alias("value")),
        renew.select(F.lit("wind").alias("series"), "date", "ts", F.col("wind").alias("value")),
        demand.select(F.lit("demand").alias("series"), "date", "ts", F.col("Demand").alias("value")),
        residual.select(F.lit("residual").alias("series"), "date", "ts", "value"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, raw tables as views) stating what each query returns.
# Defaults: the alphabetically first region, every covered day.

_BIN = "(timestamp - to_minutes((hour(timestamp) * 60 + minute(timestamp)) % 30) - to_seconds(second(timestamp)))"

_SEASON_P = with_views("bid_day_offer", "dispatch_region", extra=(FIRST_DAY_CTE,))

_PRICE_BODY = f"""SELECT CAST(timestamp AS DATE) AS date,
  sum({" + ".join(f"coalesce(PRICEBAND{k}, 0)" for k in range(1, 11))})
  / nullif(sum({" + ".join(f"CAST(PRICEBAND{k} IS NOT NULL AS BIGINT)" for k in range(1, 11))}), 0) AS Price
FROM f_bid_day_offer, p WHERE {season_sql()} GROUP BY ALL"""

_AVAIL_BODY = f"""SELECT CAST(timestamp AS DATE) AS date, timestamp AS ts,
  sum({" + ".join(f"coalesce(BANDAVAIL{k}, 0)" for k in range(1, 11))}) AS Avail_MW
FROM f_bid_per_offer, p WHERE {season_sql()} GROUP BY ALL"""

_RRP_BODY = f"""SELECT CAST(timestamp AS DATE) AS date, timestamp AS ts, RRP
FROM f_dispatch_region, p WHERE {season_sql()}"""

DAILY_OFFER_PRICE_SQL = _SEASON_P + _PRICE_BODY

AVAILABILITY_CURVE_SQL = with_views("bid_day_offer", "bid_per_offer", "dispatch_region", extra=(FIRST_DAY_CTE,)) + _AVAIL_BODY

RRP_CURVE_SQL = _SEASON_P + _RRP_BODY

_RENEW = f"""renew AS (
  SELECT CAST({_BIN} AS DATE) AS date, {_BIN} AS ts,
         coalesce(sum(TOTALCLEARED), 0) AS Renewable_MW,
         coalesce(sum(CASE WHEN FuelType = 'Solar - Solar' THEN TOTALCLEARED END), 0) AS solar,
         coalesce(sum(CASE WHEN FuelType = 'Wind - Wind' THEN TOTALCLEARED END), 0) AS wind
  FROM f_unit_solution, p WHERE {season_sql()} AND FuelType IN ('Solar - Solar', 'Wind - Wind') GROUP BY ALL)"""

_DEMAND = f"""dem AS (
  SELECT CAST({_BIN} AS DATE) AS date, {_BIN} AS ts, avg(OPERATIONAL_DEMAND) AS Demand
  FROM f_operational_demand, p WHERE {season_sql()} GROUP BY ALL)"""

_SEASON_VIEWS = ("bid_day_offer", "dispatch_region", "unit_solution", "operational_demand")

RENEWABLE_GENERATION_SPLIT_SQL = with_views(*_SEASON_VIEWS, extra=(FIRST_DAY_CTE, _RENEW)) + "SELECT * FROM renew"

OPERATIONAL_DEMAND_BINS_SQL = with_views(*_SEASON_VIEWS, extra=(FIRST_DAY_CTE, _DEMAND)) + "SELECT * FROM dem"

RESIDUAL_DEMAND_SQL = with_views(*_SEASON_VIEWS, extra=(FIRST_DAY_CTE, _RENEW, _DEMAND)) + """SELECT d.date, d.ts, d.Demand, r.Renewable_MW, r.solar, r.wind, d.Demand - r.Renewable_MW AS Residual
FROM dem d JOIN renew r ON d.date = r.date AND d.ts = r.ts"""

TRIMMED_AVAILABILITY_SQL = with_views(
    "bid_day_offer", "bid_per_offer", "intermittent_forecast", "dispatch_region",
    extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE, effective_cte(season_sql("b")), CAPPED_CTE),
) + f"""SELECT CAST({_BIN} AS DATE) AS date, {_BIN} AS ts, coalesce(sum(MW), 0) AS MW FROM capped GROUP BY ALL"""


def _tod(series_sql: str, ts: str, value: str) -> str:
    return f"""SELECT strftime({ts}, '%H:%M') AS tod, avg({value}) AS value, count({value}) AS n
FROM ({series_sql}) GROUP BY ALL"""


TOD_PROFILE_AVAILABILITY_SQL = with_views("bid_day_offer", "bid_per_offer", "dispatch_region", extra=(FIRST_DAY_CTE,)) + _tod(
    _AVAIL_BODY, "ts", "Avail_MW"
)
TOD_PROFILE_RRP_SQL = _SEASON_P + _tod(_RRP_BODY, "ts", "RRP")
TOD_PROFILE_RENEWABLES_SQL = with_views(*_SEASON_VIEWS, extra=(FIRST_DAY_CTE, _RENEW)) + _tod("SELECT * FROM renew", "ts", "Renewable_MW")
TOD_PROFILE_DEMAND_SQL = with_views(*_SEASON_VIEWS, extra=(FIRST_DAY_CTE, _DEMAND)) + _tod("SELECT * FROM dem", "ts", "Demand")
TOD_PROFILE_RESIDUAL_SQL = with_views(*_SEASON_VIEWS, extra=(FIRST_DAY_CTE, _RENEW, _DEMAND)) + _tod(
    "SELECT d.ts, d.Demand - r.Renewable_MW AS Residual FROM dem d JOIN renew r ON d.date = r.date AND d.ts = r.ts", "ts", "Residual"
)

DAILY_BID_METRICS_SQL = with_views(
    "bid_day_offer", "bid_per_offer", "dispatch_region", "unit_solution", "operational_demand", extra=(FIRST_DAY_CTE, _RENEW, _DEMAND)
) + f"""SELECT 'price' AS series, date, CAST(date AS TIMESTAMP) AS ts, Price AS value FROM ({_PRICE_BODY})
UNION ALL SELECT 'availability', date, ts, Avail_MW FROM ({_AVAIL_BODY})
UNION ALL SELECT 'rrp', date, ts, RRP FROM ({_RRP_BODY})
UNION ALL SELECT 'renewable', date, ts, Renewable_MW FROM renew
UNION ALL SELECT 'solar', date, ts, solar FROM renew
UNION ALL SELECT 'wind', date, ts, wind FROM renew
UNION ALL SELECT 'demand', date, ts, Demand FROM dem
UNION ALL SELECT 'residual', d.date, d.ts, d.Demand - r.Renewable_MW FROM dem d JOIN renew r ON d.date = r.date AND d.ts = r.ts"""
