"""What prices would be had a supplier offered nothing, or a unit offered its volume at another price.

Offers meet by region and hour. Within an interval, one curve of the volume
offered up to each price answers every question: an owner's own volume is
constant between two of its prices, so the price without that owner is found
by looking up the curve once for each of its bands, and no stack is built anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.timecols import market_date
from bidlake.operators.forecast import effective_max
from bidlake.plans.bidstack import chosen_forecasts
from bidlake.plans.market import MarketData
from bidlake.plans.offers import BANDS, daily_band_prices, first_and_last_offers, regular_runs, unit_output

# MW by which offers may fall short of demand and still meet it.
SLACK = 0.0005


class Curve:
    """The volume offered up to each price in one region and interval."""

    def __init__(self, price: np.ndarray, mw: np.ndarray):
        self.prices, place = np.unique(price, return_inverse=True)
        self.volume = np.cumsum(np.bincount(place, mw, len(self.prices)))

    def price_of(self, wanted: np.ndarray | float) -> np.ndarray:
        """The lowest price with `wanted` MW at or below it; infinite if there is none."""
        return np.append(self.prices, np.inf)[np.searchsorted(self.volume, wanted)]

    def volume_at(self, price: np.ndarray) -> np.ndarray:
        """MW offered at or below `price`."""
        return np.append(0.0, self.volume)[np.searchsorted(self.prices, price, "right")]

    def price_without(self, owner: np.ndarray, price: np.ndarray, mw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Per owner (numbered from 0): the lowest price at which the others offer `wanted[owner]` MW.

        `owner`, `price` and `mw` list the owners' bands, which are part of the curve.
        """
        count = len(wanted)
        # Each owner starts with no volume at all, then adds its bands by price.
        owner, price, mw = np.append(np.arange(count), owner), np.append(np.full(count, -np.inf), price), np.append(np.zeros(count), mw)
        order = np.lexsort((price, owner))
        owner, price, own = owner[order], price[order], np.cumsum(mw[order])
        starts = np.searchsorted(owner, np.arange(count))
        own -= own[starts][owner]
        until = np.append(price[1:], np.inf)
        until[np.append(starts[1:], len(price)) - 1] = np.inf
        found = np.maximum(self.price_of(wanted[owner] + own), price)
        return np.minimum.reduceat(np.where(found < until, found, np.inf), starts)


def offers_by_interval(market: MarketData) -> DataFrame:
    """Last offers of all units with `demand` of their region: `mw1`.. and `price1`.. by band, `most` usable MW, `supplier`."""
    offers = market.filtered("bid_per_offer", keep=("OFFERDATETIME",))
    offers, forecasts = market.spread("bid_per_offer", offers, chosen_forecasts(market).select("DUID", "timestamp", "FORECAST_POE50"))
    offers = offers.join(forecasts, ["DUID", "timestamp"], "left")
    most = F.min(effective_max(F.col("FORECAST_POE50"), F.col("MAXAVAIL")))
    last = first_and_last_offers(offers, most=most, REGIONID=F.first("REGIONID")).select("DUID", "timestamp", "last.*")
    prices = daily_band_prices(market.filtered("bid_day_offer", keep=("PARTICIPANTID",)), supplier=F.min("PARTICIPANTID"))
    demand = unit_output(regular_runs(market, "unit_solution")).groupBy("REGIONID", "timestamp").agg(F.sum("mw").alias("demand"))
    priced = last.withColumn("date", market_date("timestamp")).join(prices, ["DUID", "date"])
    return priced.join(demand.where(F.col("demand") > SLACK), ["REGIONID", "timestamp"])


def intervals_of(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, Curve, float, float]]:
    """Per interval whose offers meet demand: its units, their prices and usable MW by band, the curve, demand and clearing price."""
    for _, units in rows.groupby("timestamp"):
        price = units[[f"price{k}" for k in BANDS]].to_numpy(float)
        mw = np.where(np.isnan(price), 0.0, units[[f"mw{k}" for k in BANDS]].to_numpy(float).clip(0))
        most = units["most"].fillna(np.inf).to_numpy(float).clip(0)
        mw = np.diff(np.minimum(np.cumsum(mw, axis=1), most[:, None]), axis=1, prepend=0.0)
        offers = mw.sum(axis=1) > 0
        units, price, mw = units[offers], price[offers], mw[offers]
        curve, demand = Curve(price[mw > 0], mw[mw > 0]), float(units["demand"].iloc[0]) if len(units) else np.inf
        clearing = float(curve.price_of(demand - SLACK))
        if clearing < np.inf:
            yield units, price, mw, curve, demand, clearing


def by_hour(offers: DataFrame, run: Callable[[pd.DataFrame], pd.DataFrame], fields: str) -> DataFrame:
    """Apply `run` to the offers of each region and hour."""
    return offers.groupBy("REGIONID", F.date_trunc("HOUR", "timestamp")).applyInPandas(run, fields)


def prices_without_suppliers(rows: pd.DataFrame) -> pd.DataFrame:
    """Per interval and supplier: the clearing price with and without its offers, the latter null if demand is not met."""
    out = [pd.DataFrame(columns=["REGIONID", "PARTICIPANTID", "date", "price_with", "price_without"])]
    for units, price, mw, curve, demand, clearing in intervals_of(rows):
        owner, names = pd.factorize(units["supplier"])
        unit, band = np.nonzero((mw > 0) & (owner >= 0)[:, None])  # units without a supplier stay in the stack
        if len(names):
            without = curve.price_without(owner[unit], price[unit, band], mw[unit, band], np.full(len(names), demand - SLACK))
            first = units.iloc[0]
            own = {"REGIONID": first["REGIONID"], "PARTICIPANTID": names, "date": first["date"], "price_with": clearing}
            out.append(pd.DataFrame(own | {"price_without": np.where(without < np.inf, without, np.nan)}))
    return pd.concat(out[1:] or out)


def pivotal_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """How often demand could not be met without a supplier, and what its offers did to the price otherwise, per region and market date."""
    fields = "REGIONID string, PARTICIPANTID string, date date, price_with double, price_without double"
    cases = by_hour(offers_by_interval(MarketData(spark, folder)), prices_without_suppliers, fields)
    met = F.col("price_without").isNotNull()
    return cases.groupBy("REGIONID", "PARTICIPANTID", "date").agg(
        F.count("*").alias("intervals"),
        F.count_if(~met).alias("pivotal"),
        F.avg(F.when(met, F.col("price_with"))).alias("price_with"),
        F.avg("price_without").alias("price_without"),
    )


def sales_at_other_prices(rows: pd.DataFrame) -> pd.DataFrame:
    """Per interval, unit and case: MW sold and the clearing price.

    Case 0 keeps the unit's own bands; case k offers all its MW at its price of band k.
    """
    out = [pd.DataFrame(columns=["DUID", "date", "Band", "Price", "sold", "clearing"])]
    for units, price, mw, curve, demand, clearing in intervals_of(rows):
        volume = mw.sum(axis=1)
        unit, band = np.nonzero(mw > 0)
        own = (unit, price[unit, band], mw[unit, band])
        wanted = np.full(len(units), demand - SLACK)
        alone = curve.price_without(*own, wanted)  # the others meet demand by themselves
        helped = np.where(wanted > volume, curve.price_without(*own, wanted - volume), -np.inf)  # they do with all of the unit's MW
        cleared = np.column_stack([np.full(len(units), clearing), np.minimum(alone[:, None], np.maximum(price, helped[:, None]))])
        up_to = lambda compare: (mw[:, None, :] * compare(price[:, None, :], cleared[:, :, None])).sum(axis=2)
        others = curve.volume_at(cleared) - up_to(np.less_equal)
        below = np.column_stack([up_to(np.less)[:, 0], volume[:, None] * (price < cleared[:, 1:])])
        sold = np.maximum(below, demand - others).round(6)
        offered = np.column_stack([np.full(len(units), np.nan), price])
        unit, case = np.nonzero(~np.isnan(cleared))
        out.append(pd.DataFrame({
            "DUID": units["DUID"].to_numpy()[unit], "date": units["date"].iloc[0], "Band": case,
            "Price": offered[unit, case], "sold": sold[unit, case], "clearing": cleared[unit, case],
        }))
    return pd.concat(out[1:] or out)


def bid_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What each unit would have sold and earned per market date with all its volume at one of its band prices."""
    fields = "DUID string, date date, Band int, Price double, sold double, clearing double"
    cases = by_hour(offers_by_interval(MarketData(spark, folder)), sales_at_other_prices, fields)
    return cases.groupBy("DUID", "date", "Band").agg(
        F.min("Price").alias("Price"),
        F.count("*").alias("intervals"),
        (F.sum("sold") / 12).alias("sold_mwh"),
        (F.sum(F.col("sold") * F.col("clearing")) / 12).alias("revenue"),
    )
