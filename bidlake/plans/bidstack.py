"""Bid stacks: forecast-capped availability priced at the day's mean band prices.

Steps for a region set R and a window of instants:
  1. availability offers (filtered, enriched) in the window and R,
  2. left join of the chosen forecast per (DUID, timestamp) -> effective maximum,
  3. top-band cap per (REGIONID, DUID, timestamp) on wide rows, then unpivot,
  4. inner join of the mean band prices of the bid day (null-safe on REGIONID),
  5. fuel per unit from dispatch results, drop unknown price / volume,
  6. mean of like blocks and running volume per instant (`merit_order`),
  7. demand per instant from dispatch results and the crossing price.
Steps 2-3 share one (DUID, timestamp) exchange. The price and fuel sides are
per-unit lookups, which Spark broadcasts while they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.timecols import market_date
from bidlake.operators.cap import cap_top_band, cap_top_band_cascade, cap_top_band_wide
from bidlake.operators.forecast import best_forecast, effective_max
from bidlake.operators.stack import (
    band_mean_prices,
    band_mean_prices_wide,
    crossing,
    merit_order,
    parse_regions,
    price_blocks,
    region_filter,
    stack_order_key,
)
from bidlake.plans.market import MarketData, day_window, ntz, to_date, to_instant
from bidlake.plans.day_store import open_market
from bidlake.plans.storage import work_dir
from bidlake.sources.files import exists
from bidlake.plans.sql_views import (
    BEST_FORECAST_CTE,
    CAPPED_CTE,
    FIRST_DAY_CTE,
    FIRST_REGION_SQL,
    STACK_VIEWS,
    day_sql,
    effective_cte,
    noon_sql,
    stack_ctes,
    with_views,
)

STACK_COLUMNS = ["timestamp", "FuelType", "Price", "Band", "MW", "CumVol", "xmin", "xmax"]


def _in_window(md: MarketData, name: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Filtered rows of `name` in [start, end); end None means exactly `start`; no bounds means all timed rows."""
    if start is None:
        return md.filtered(name).where(F.col("timestamp").isNotNull())
    if end is None:
        return md.in_window(name, start, start + dt.timedelta(seconds=1)).where(F.col("timestamp") == ntz(start))
    return md.in_window(name, start, end)


def chosen_forecasts(md: MarketData, start=None, end=None, strict: bool = False) -> DataFrame:
    """Best forecast per (DUID, timestamp); the window is on the group key, so it prunes exactly."""
    fc = _in_window(md, "intermittent_forecast", start, end)
    return best_forecast(fc, strict=strict)


def effective_availability(md: MarketData, regions=None, start=None, end=None, strict: bool = False) -> DataFrame:
    """Availability offers with FORECAST_POE50 and effective_maxavail attached (wide rows)."""
    bids = region_filter(_in_window(md, "bid_per_offer", start, end), regions)
    fc = _in_window(md, "intermittent_forecast", start, end)
    if start is None or (end is not None and end - start > dt.timedelta(days=1)):
        bids, fc = md.spread("bid_per_offer", bids, fc)
    fc = best_forecast(fc, strict=strict).select("DUID", "timestamp", "FORECAST_POE50")
    joined = bids.join(fc, ["DUID", "timestamp"], "left")
    return joined.withColumn("effective_maxavail", effective_max(F.col("FORECAST_POE50"), F.col("MAXAVAIL")))


def effective_max_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Usable maximum of every availability offer row (whole history)."""
    md = open_market(spark, folder)
    return effective_availability(md).select(
        "REGIONID", "DUID", "timestamp", "MAXAVAIL", "FORECAST_POE50", "effective_maxavail"
    )


def capped_availability(md: MarketData, regions=None, start=None, end=None, strict: bool = False) -> DataFrame:
    """Top-band capped availability, long form (REGIONID, DUID, timestamp, Band, MW)."""
    return cap_top_band(effective_availability(md, regions, start, end, strict))


def cap_top_band_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top-band cap of every availability offer (whole history)."""
    return capped_availability(open_market(spark, folder))


def cap_top_band_cascade_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cascading cap (highest bands emptied first) of every unit-interval (whole history)."""
    return cap_top_band_cascade(effective_availability(open_market(spark, folder)))


def best_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen forecast per wind / solar unit and interval (whole history)."""
    return chosen_forecasts(open_market(spark, folder)).select(
        "DUID", "timestamp", "ORIGIN", "FORECAST_PRIORITY", "OFFERDATETIME", "FORECAST_POE50"
    )


def best_forecast_strict_query(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot form of forecast choice: null-voided groups, ties kept (whole history)."""
    return chosen_forecasts(open_market(spark, folder), strict=True).select(
        "DUID", "timestamp", "ORIGIN", "FORECAST_PRIORITY", "OFFERDATETIME", "FORECAST_POE50"
    )


def day_prices(md: MarketData, regions, day: dt.date) -> DataFrame:
    """Mean price of each band per (REGIONID, DUID) over the bid day."""
    start, end = day_window(day)
    bids = region_filter(_in_window(md, "bid_day_offer", start, end), regions)
    return band_mean_prices(bids)


def band_mean_prices_query(spark: SparkSession, folder: str, region: str = "all", day=None) -> DataFrame:
    """Band mean prices per unit for region set `region` on market day `day` (default: first day)."""
    md = open_market(spark, folder)
    day = to_date(day) if day is not None else md.first_day()
    return day_prices(md, parse_regions(region), day)


def band_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Mean offer price of each band per unit and market day over the whole history, long form.

    The bulk form of `band_mean_prices`: one partial aggregation over all
    bid days, then an unpivot of the small per-day result.
    """
    md = open_market(spark, folder)
    bids = md.filtered("bid_day_offer").where(F.col("timestamp").isNotNull())
    return band_mean_prices(bids.withColumn("date", market_date("timestamp")), keys=("REGIONID", "DUID", "date"))


def stack_blocks(
    md: MarketData,
    regions,
    day: dt.date,
    instant: dt.datetime | None = None,
    strict: bool = False,
    price_day: str = "market",
):
    """Priced, fuel-tagged capped blocks of one market day (or one instant of it).

    `price_day="utc"` averages prices over the UTC day of `day` (10:00 to
    10:00 market time) instead of the market day.
    """
    start, end = day_window(day)
    if instant is not None:
        start, end = instant, None
    capped = cap_top_band_wide(effective_availability(md, regions, start, end, strict), out_stem="_capped")
    # One day's prices (units x bands), wide: the adaptive planner broadcasts them from their measured size.
    pstart, pend = day_window(day)
    if price_day == "utc":
        pstart, pend = pstart + dt.timedelta(hours=10), pend + dt.timedelta(hours=10)
    prices = band_mean_prices_wide(region_filter(_in_window(md, "bid_day_offer", pstart, pend), regions)).withColumnRenamed(
        "REGIONID", "_p_region"
    ).withColumnRenamed("DUID", "_p_duid")
    on = capped["REGIONID"].eqNullSafe(prices["_p_region"]) & (capped["DUID"] == prices["_p_duid"])
    priced = price_blocks(capped, prices, on, ["timestamp", "DUID"])
    tagged = priced.join(md.fuels(), "DUID", "left")
    return tagged.where(F.col("Price").isNotNull() & F.col("MW").isNotNull())


def bid_stack_day(spark: SparkSession, folder: str, region: str = "all", day=None) -> DataFrame:
    """Merit-order stack for every 5-minute interval of market day `day` (default: first day)."""
    md = open_market(spark, folder)
    day = to_date(day) if day is not None else md.first_day()
    return merit_order(stack_blocks(md, parse_regions(region), day)).select(*STACK_COLUMNS)


def _demand(md: MarketData, regions, start, end) -> DataFrame:
    units = region_filter(_in_window(md, "unit_solution", start, end), regions)
    return units.groupBy("timestamp").agg(F.coalesce(F.sum("TOTALCLEARED"), F.lit(0.0)).alias("demand"))


def clearing_point_day(spark: SparkSession, folder: str, region: str = "all", day=None) -> DataFrame:
    """Per interval of the day: total cleared volume and the stack's crossing price."""
    md = open_market(spark, folder)
    day = to_date(day) if day is not None else md.first_day()
    regions = parse_regions(region)
    stack = merit_order(stack_blocks(md, regions, day))
    start, end = day_window(day)
    return crossing(stack, _demand(md, regions, start, end)).select("timestamp", "demand", "marg_price")


def _default_instant(md: MarketData) -> dt.datetime | None:
    day = md.first_day()
    return None if day is None else dt.datetime.combine(day, dt.time(12, 0))


def bid_stack_snapshot(
    spark: SparkSession, folder: str, region: str = "all", instant=None, keep_ties: bool = False, price_day: str = "market"
) -> DataFrame:
    """Merit-order stack at one instant (default: noon of the first covered day).

    `keep_ties` uses the strict forecast choice (null-voided groups, tied
    forecasts all kept, so tied availability rows count twice); `price_day`
    as in `stack_blocks`.
    """
    md = open_market(spark, folder)
    instant = to_instant(instant) if instant is not None else _default_instant(md)
    stack = merit_order(stack_blocks(md, parse_regions(region), instant.date(), instant, keep_ties, price_day))
    return stack.select(*STACK_COLUMNS[1:])


def clearing_point_snapshot(
    spark: SparkSession, folder: str, region: str = "all", instant=None, keep_ties: bool = False, price_day: str = "market"
) -> DataFrame:
    """Exactly one row: cleared volume at the instant and the stack's crossing price."""
    md = open_market(spark, folder)
    instant = to_instant(instant) if instant is not None else _default_instant(md)
    regions = parse_regions(region)
    stack = merit_order(stack_blocks(md, regions, instant.date(), instant, keep_ties, price_day))
    units = region_filter(_in_window(md, "unit_solution", instant, None), regions)
    demand = units.agg(F.coalesce(F.sum("TOTALCLEARED"), F.lit(0.0))).scalar()
    reaches = F.col("CumVol") >= demand
    # A global aggregate yields its one row even over an empty stack.
    return stack.agg(
        F.min_by(F.col("Price"), F.when(reaches, stack_order_key())).alias("marg_price")
    ).select(demand.alias("demand"), "marg_price")


def _history_rows(md: MarketData, name: str, days: list[dt.date] | None) -> DataFrame:
    """Timed rows of `name`, limited to market dates `days` when given."""
    if days is None:
        return md.filtered(name).where(F.col("timestamp").isNotNull())
    return md.on_days(name, days)


def regional_history_stack(md: MarketData, days: list[dt.date] | None = None) -> DataFrame:
    """Stack of every (region, interval) of the history (or of `days`), each day priced by its own bid day."""
    bids = _history_rows(md, "bid_per_offer", days).where(F.col("REGIONID").isNotNull())
    bids, fc = md.spread("bid_per_offer", bids, _history_rows(md, "intermittent_forecast", days))
    fc = best_forecast(fc)
    eff = bids.join(fc.select("DUID", "timestamp", "FORECAST_POE50"), ["DUID", "timestamp"], "left").withColumn(
        "effective_maxavail", effective_max(F.col("FORECAST_POE50"), F.col("MAXAVAIL"))
    )
    capped = cap_top_band_wide(eff, out_stem="_capped").withColumn("date", market_date("timestamp"))
    bidday = _history_rows(md, "bid_day_offer", days).where(F.col("REGIONID").isNotNull())
    prices = band_mean_prices_wide(bidday.withColumn("date", market_date("timestamp")), keys=("REGIONID", "DUID", "date"))
    priced = price_blocks(capped, prices, ["REGIONID", "DUID", "date"], ["REGIONID", "timestamp", "DUID"])
    tagged = priced.join(md.fuels(), "DUID", "left").where(F.col("Price").isNotNull() & F.col("MW").isNotNull())
    return merit_order(tagged.select("REGIONID", "timestamp", "FuelType", "Price", "Band", "MW"), partition=("REGIONID", "timestamp"))


def regional_history_crossing(md: MarketData, days: list[dt.date] | None = None) -> DataFrame:
    """Crossing point of every (region, interval) stack with its cleared demand."""
    stack = regional_history_stack(md, days)
    units = _history_rows(md, "unit_solution", days).where(F.col("REGIONID").isNotNull())
    demand = units.groupBy("REGIONID", "timestamp").agg(F.coalesce(F.sum("TOTALCLEARED"), F.lit(0.0)).alias("demand"))
    return crossing(stack, demand, partition=("REGIONID", "timestamp"))


HISTORY_FIELDS = "REGIONID string, timestamp timestamp_ntz, demand double, marg_price double, stack_mw double, date date"


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The clearing points stored in `out`, without the rows that only mark a date."""
    rows = spark.read.schema(HISTORY_FIELDS).parquet(out) if exists(spark, out) else spark.createDataFrame([], HISTORY_FIELDS)
    return rows.where("REGIONID is not null").drop("date")


def write_history(md: MarketData, out: str, days: list[dt.date] | None = None) -> None:
    """Store the clearing points of all market dates, or renew those of `days`.

    Every renewed date gets a row without region, so a date whose points are
    gone loses its old ones too.
    """
    rows = regional_history_crossing(md, days).select("REGIONID", "timestamp", "demand", "marg_price", "stack_mw", market_date("timestamp").alias("date"))
    if days:
        marks = md.spark.createDataFrame([(day,) for day in days], "date date")
        rows = rows.unionByName(marks, allowMissingColumns=True)
    rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out)


def clearing_price_history(spark: SparkSession, folder: str, out: str | None = None, days=None) -> DataFrame:
    """Clearing point of every region and interval, stored by market date in `out`; `days` renews only some dates."""
    out = out or work_dir(spark, "clearing_price_history")
    write_history(open_market(spark, folder), out, [to_date(d) for d in days] if days is not None else None)
    return read_history(spark, out)


def price_setting_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and day: how many intervals each fuel set the stack's price, and at what mean price."""
    md = open_market(spark, folder)
    set_rows = regional_history_crossing(md).where(F.col("marg_price").isNotNull())
    return set_rows.groupBy("REGIONID", market_date("timestamp").alias("date"), F.col("setter_fuel").alias("FuelType")).agg(
        F.count(F.lit(1)).alias("intervals"), F.avg("marg_price").alias("mean_price")
    )


def supply_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Supply tightness per region and interval: offered stack volume left over after cleared demand.

    headroom = stack_mw - demand and tightness = demand / stack_mw (null
    without demand or stack), from the same per-region stacks as the
    clearing history; intervals whose demand exceeds the stack show negative
    headroom and no marginal price.
    """
    md = open_market(spark, folder)
    points = regional_history_crossing(md)
    return points.select(
        "REGIONID",
        "timestamp",
        "stack_mw",
        "demand",
        (F.col("stack_mw") - F.col("demand")).alias("headroom"),
        (F.col("demand") / F.nullif(F.col("stack_mw"), F.lit(0.0))).alias("tightness"),
    )


def marginal_price_vs_rrp(spark: SparkSession, folder: str, region: str | None = None, day=None) -> DataFrame:
    """Stack crossing price against the published regional price per interval of one day."""
    md = open_market(spark, folder)
    region = region or md.first_region()
    day = to_date(day) if day is not None else md.first_day()
    points = clearing_point_day(spark, folder, region, day)
    start, end = day_window(day)
    rrp = (
        _in_window(md, "dispatch_region", start, end)
        .where(F.col("REGIONID") == region)
        .groupBy("timestamp")
        .agg(F.avg("RRP").alias("rrp"))
    )
    return points.join(rrp, "timestamp", "left").select(
        "timestamp", "demand", "marg_price", "rrp", (F.col("marg_price") - F.col("rrp")).alias("diff")
    )



# Reference SQL (DuckDB, raw tables as views) stating what each query returns.
# Defaults: every region, the first covered market day, noon of that day.

BEST_FORECAST_SQL = (
    with_views("intermittent_forecast", extra=(BEST_FORECAST_CTE,))
    + "SELECT DUID, timestamp, ORIGIN, FORECAST_PRIORITY, OFFERDATETIME, FORECAST_POE50 FROM fc"
)

BEST_FORECAST_STRICT_SQL = with_views(
    "intermittent_forecast",
    extra=(
        """s AS (
  SELECT *, max(FORECAST_PRIORITY) OVER w AS _pm, max(OFFERDATETIME) OVER w AS _om, count(*) OVER w AS _n,
         count(CASE WHEN FORECAST_PRIORITY IS NOT NULL AND OFFERDATETIME IS NOT NULL THEN 1 END) OVER w AS _k
  FROM f_intermittent_forecast WHERE timestamp IS NOT NULL WINDOW w AS (PARTITION BY DUID, timestamp))""",
    ),
) + (
    "SELECT DUID, timestamp, ORIGIN, FORECAST_PRIORITY, OFFERDATETIME, FORECAST_POE50 FROM s "
    "WHERE FORECAST_PRIORITY = _pm AND OFFERDATETIME = _om AND _n = _k"
)

_ALL_VIEWS = ("bid_per_offer", "intermittent_forecast", "bid_day_offer")

EFFECTIVE_MAX_AVAILABILITY_SQL = (
    with_views(*_ALL_VIEWS, extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE, effective_cte()))
    + "SELECT REGIONID, DUID, timestamp, MAXAVAIL, FORECAST_POE50, effective_maxavail FROM eff"
)

CAP_TOP_BAND_SQL = (
    with_views(*_ALL_VIEWS, extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE, effective_cte(), CAPPED_CTE))
    + "SELECT REGIONID, DUID, timestamp, Band, MW FROM capped"
)

CAP_TOP_BAND_CASCADE_SQL = with_views(
    *_ALL_VIEWS,
    extra=(
        FIRST_DAY_CTE,
        BEST_FORECAST_CTE,
        effective_cte(),
        CAPPED_CTE.replace(
            "CASE WHEN _c IS NULL THEN NULL WHEN _c THEN greatest(MW - _over, 0) ELSE MW END AS MW",
            "CASE WHEN _c IS NULL THEN NULL WHEN _c THEN greatest(MW - _over, 0) ELSE MW END AS MW, MW AS _orig",
        ),
        """bs AS (
  SELECT REGIONID, DUID, timestamp, Band,
         CASE WHEN count(_orig) = count(*) THEN sum(_orig) END AS b,
         CASE WHEN count(MW) = count(*) THEN sum(MW) END AS c
  FROM capped GROUP BY ALL)""",
        """ge AS (
  SELECT REGIONID, DUID, timestamp,
         min(effective_maxavail) AS e
  FROM eff GROUP BY ALL)""",
        """gu AS (
  SELECT REGIONID, DUID, timestamp, bool_or(b IS NULL) AS unk, sum(coalesce(b, 0)) AS total
  FROM bs GROUP BY ALL)""",
    ),
) + """SELECT bs.REGIONID, bs.DUID, bs.timestamp, bs.Band,
       CASE WHEN gu.unk OR ge.e IS NULL THEN bs.c
            ELSE greatest(0, bs.b - greatest(0, (gu.total - ge.e) - coalesce(sum(bs.b) OVER (
                 PARTITION BY bs.REGIONID, bs.DUID, bs.timestamp ORDER BY bs.Band DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) END AS MW
FROM bs
JOIN gu ON bs.REGIONID IS NOT DISTINCT FROM gu.REGIONID AND bs.DUID = gu.DUID AND bs.timestamp = gu.timestamp
JOIN ge ON bs.REGIONID IS NOT DISTINCT FROM ge.REGIONID AND bs.DUID = ge.DUID AND bs.timestamp = ge.timestamp"""

BAND_MEAN_PRICES_SQL = with_views("bid_day_offer", extra=(FIRST_DAY_CTE,)) + f"""SELECT REGIONID, DUID, CAST(u.Band AS INTEGER) AS Band, avg(u.Price) AS Price
FROM f_bid_day_offer b, p, (VALUES {", ".join(f"({k}, b.PRICEBAND{k})" for k in range(1, 11))}) u(Band, Price)
WHERE {day_sql("b")} GROUP BY ALL"""

BAND_PRICE_HISTORY_SQL = with_views("bid_day_offer") + f"""SELECT REGIONID, DUID, CAST(b.timestamp AS DATE) AS date,
       CAST(u.Band AS INTEGER) AS Band, avg(u.Price) AS Price
FROM f_bid_day_offer b, (VALUES {", ".join(f"({k}, b.PRICEBAND{k})" for k in range(1, 11))}) u(Band, Price)
WHERE b.timestamp IS NOT NULL GROUP BY ALL"""

_DAY_STACK = with_views(
    *STACK_VIEWS, extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE) + stack_ctes(day_sql("b"), day_sql("b"), day_sql())
)

BID_STACK_DAY_SQL = _DAY_STACK + "SELECT timestamp, FuelType, Price, Band, MW, CumVol, CumVol - MW AS xmin, CumVol AS xmax FROM stack"

CLEARING_POINT_DAY_SQL = _DAY_STACK + "SELECT timestamp, demand, marg_price FROM crossing"

_NOON_STACK = with_views(
    *STACK_VIEWS, extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE) + stack_ctes(noon_sql("b"), day_sql("b"), noon_sql())
)

BID_STACK_SNAPSHOT_SQL = _NOON_STACK + "SELECT FuelType, Price, Band, MW, CumVol, CumVol - MW AS xmin, CumVol AS xmax FROM stack"

CLEARING_POINT_SNAPSHOT_SQL = _NOON_STACK + f"""SELECT
  (SELECT coalesce(sum(TOTALCLEARED), 0) FROM f_unit_solution, p WHERE {noon_sql()}) AS demand,
  (SELECT s.Price FROM stack s
    WHERE s.CumVol >= (SELECT coalesce(sum(TOTALCLEARED), 0) FROM f_unit_solution, p WHERE {noon_sql()})
    ORDER BY s._rn LIMIT 1) AS marg_price"""

_HISTORY = with_views(
    *STACK_VIEWS,
    extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE)
    + stack_ctes("b.REGIONID IS NOT NULL", "b.REGIONID IS NOT NULL", "REGIONID IS NOT NULL", regional=True),
)

CLEARING_PRICE_HISTORY_SQL = _HISTORY + "SELECT REGIONID, timestamp, demand, marg_price, stack_mw FROM crossing"

SUPPLY_HEADROOM_SQL = _HISTORY + """SELECT REGIONID, timestamp, stack_mw, demand, stack_mw - demand AS headroom,
       demand / nullif(stack_mw, 0) AS tightness
FROM crossing"""

PRICE_SETTING_FUEL_SQL = _HISTORY + """SELECT REGIONID, CAST(timestamp AS DATE) AS date, setter_fuel AS FuelType,
       count(*) AS intervals, avg(marg_price) AS mean_price
FROM crossing WHERE marg_price IS NOT NULL GROUP BY ALL"""

_REGION = f"REGIONID = {FIRST_REGION_SQL}"

MARGINAL_PRICE_VS_RRP_SQL = with_views(
    *STACK_VIEWS,
    "dispatch_region",
    extra=(FIRST_DAY_CTE, BEST_FORECAST_CTE)
    + stack_ctes(f"{day_sql('b')} AND b.{_REGION}", f"{day_sql('b')} AND b.{_REGION}", f"{day_sql()} AND {_REGION}")
    + (f"rrp AS (SELECT timestamp, avg(RRP) AS rrp FROM f_dispatch_region, p WHERE {day_sql()} AND {_REGION} GROUP BY ALL)",),
) + """SELECT c.timestamp, c.demand, c.marg_price, r.rrp, c.marg_price - r.rrp AS diff
FROM crossing c LEFT JOIN rrp r ON c.timestamp = r.timestamp"""
