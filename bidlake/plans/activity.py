"""Market activity summaries over whole histories.

Rebidding, forecast error, outages, binding constraints, generation by fuel,
approximate price percentiles and unit counts, and the offer in force per
unit-interval. All are grouped aggregates with map-side partial
aggregation, so a very active unit does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.columns import band_columns, trimmed
from bidlake.functions.timecols import floor_minutes, market_date, parse_market_ts
from bidlake.operators.forecast import best_forecast
from bidlake.plans.bidstack import cap_top_band_query
from bidlake.plans.market import MarketData
from bidlake.plans.sql_views import BEST_FORECAST_CTE, UNIT_MAP_CTE, nn, ts_sql, with_views

# Relative accuracy of approximate aggregates: percentile rank error 1/10000 of n,
# distinct-count standard error 1%.
PERCENTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def rebid_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Offer versions, rows and rows stamped after their interval, per unit, bid type and trading day."""
    raw = MarketData(spark, folder).raw("bid_per_offer")
    late = parse_market_ts("OFFERDATETIME") > parse_market_ts("INTERVAL_DATETIME")
    return raw.groupBy(trimmed("DUID").alias("DUID"), "BIDTYPE", "SETTLEMENTDATE").agg(
        F.count_distinct("OFFERDATETIME").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def forecast_error_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily error of the chosen POE50 forecast against measured local output, per unit."""
    md = MarketData(spark, folder)
    chosen = best_forecast(md.filtered("intermittent_forecast").where(F.col("timestamp").isNotNull()))
    chosen = chosen.where(F.col("FORECAST_POE50").isNotNull()).select("DUID", "timestamp", "FORECAST_POE50")
    measured = (
        md.filtered("scada_demand")
        .where(F.col("timestamp").isNotNull())
        .groupBy("DUID", "timestamp")
        .agg(F.avg("SCADA_VALUE").alias("measured"))
        .where(F.col("measured").isNotNull())
    )
    err = F.col("FORECAST_POE50") - F.col("measured")
    return (
        chosen.join(measured, ["DUID", "timestamp"], "inner")
        .groupBy("DUID", market_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))
    )


def outage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Finished outages (count, total and longest minutes), open and inconsistent rows per substation."""
    rows = MarketData(spark, folder).filtered("outage_detail")
    start, end = F.col("ACTUAL_START"), F.col("ACTUAL_END")
    finished = start.isNotNull() & end.isNotNull() & (end >= start)
    minutes = F.timestamp_diff("SECOND", start, end) / 60.0
    return rows.groupBy("SUBSTATIONID").agg(
        F.count(F.when(finished, 1)).alias("finished"),
        F.coalesce(F.sum(F.when(finished, minutes)), F.lit(0.0)).alias("total_minutes"),
        F.max(F.when(finished, minutes)).alias("max_minutes"),
        F.count(F.when(start.isNotNull() & F.col("ACTUAL_ENDTIME").isNull(), 1)).alias("open"),
        F.count(F.when(end < start, 1)).alias("bad"),
    )


def binding_constraints_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per constraint and day: intervals it bound, summed shadow price, worst violation."""
    rows = MarketData(spark, folder).filtered("constraint_solution").where(F.col("timestamp").isNotNull())
    binding = F.col("MARGINALVALUE").isNotNull() & (F.col("MARGINALVALUE") != 0)
    return rows.groupBy("CONSTRAINTID", market_date("timestamp").alias("date")).agg(
        F.count_distinct(F.when(binding, F.col("timestamp"))).alias("binding_intervals"),
        F.coalesce(F.sum("MARGINALVALUE"), F.lit(0.0)).alias("marginal_sum"),
        F.max("VIOLATIONDEGREE").alias("max_violation"),
    )


def generation_by_fuel_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Cleared MW per region, fuel and half hour over the whole history."""
    rows = MarketData(spark, folder).filtered("unit_solution").where(F.col("timestamp").isNotNull())
    b = floor_minutes("timestamp", 30)
    return rows.groupBy("REGIONID", "FuelType", b.alias("bin")).agg(
        F.coalesce(F.sum("TOTALCLEARED"), F.lit(0.0)).alias("MW")
    ).select("REGIONID", "FuelType", "bin", market_date("bin").alias("date"), "MW")


def approx_rrp_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily 5th / 50th / 95th percentile of regional price, with exact counts."""
    rows = MarketData(spark, folder).filtered("dispatch_region")
    rows = rows.where(F.col("timestamp").isNotNull() & F.col("RRP").isNotNull())
    q = F.percentile_approx("RRP", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return rows.groupBy("REGIONID", market_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("REGIONID", "date", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def approx_distinct_bidding_units(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct units offering energy per region and day, with exact row counts."""
    rows = MarketData(spark, folder).filtered("bid_per_offer").where(F.col("timestamp").isNotNull())
    return rows.groupBy("REGIONID", market_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("DUID", DISTINCT_RSD).alias("units"), F.count(F.lit(1)).alias("rows")
    )


def latest_offer_per_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The offer version in force per unit and interval.

    Of the rows stamped no later than their interval, the latest offer time
    wins; ties go to the largest FILE_NAME, then MAXAVAIL (null last), then
    total availability. One partially aggregated max_by per (DUID, timestamp).
    """
    md = MarketData(spark, folder)
    rows = md.filtered("bid_per_offer", keep=("OFFERDATETIME", "FILE_NAME")).where(F.col("timestamp").isNotNull())
    bands = [n for n, _ in band_columns(rows, "BANDAVAIL")]
    total = F.aggregate(F.array(*[F.coalesce(F.col(n), F.lit(0.0)) for n in bands]), F.lit(0.0), lambda a, b: a + b)
    offered = parse_market_ts("OFFERDATETIME")
    rows = rows.withColumn("_offered", offered).withColumn("total_avail", total)
    rows = rows.where(F.col("_offered").isNotNull() & (F.col("_offered") <= F.col("timestamp")))
    order = F.struct(
        F.col("_offered"),
        F.col("FILE_NAME"),
        F.col("MAXAVAIL").isNotNull().alias("_has_max"),
        F.col("MAXAVAIL"),
        F.col("total_avail"),
        F.col("OFFERDATETIME"),
        F.col("REGIONID"),
    )
    payload = F.struct("REGIONID", "OFFERDATETIME", "MAXAVAIL", "total_avail")
    return (
        rows.groupBy("DUID", "timestamp")
        .agg(F.max_by(payload, order).alias("_p"))
        .select("DUID", "timestamp", "_p.REGIONID", "_p.OFFERDATETIME", "_p.MAXAVAIL", "_p.total_avail")
    )


def underlying_demand_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hourly operational demand plus rooftop solar per region.

    Rooftop estimates may come in several versions per interval; the mean of
    the interval's estimates is used, as demand revisions are averaged too.
    """
    md = MarketData(spark, folder)
    demand = (
        md.filtered("operational_demand")
        .where(F.col("timestamp").isNotNull())
        .groupBy("REGIONID", floor_minutes("timestamp", 30).alias("ts"))
        .agg(F.avg("OPERATIONAL_DEMAND").alias("Demand"))
    )
    rooftop = (
        md.filtered("rooftop_pv")
        .where(F.col("timestamp").isNotNull())
        .groupBy("REGIONID", floor_minutes("timestamp", 30).alias("ts"))
        .agg(F.avg("POWERMEAN").alias("rooftop"))
    )
    return demand.join(rooftop, ["REGIONID", "ts"], "left").select(
        "REGIONID",
        "ts",
        market_date("ts").alias("date"),
        "Demand",
        "rooftop",
        (F.col("Demand") + F.col("rooftop")).alias("underlying"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what each query returns.

_BIN = "(timestamp - to_minutes((hour(timestamp) * 60 + minute(timestamp)) % 30) - to_seconds(second(timestamp)))"

REBID_ACTIVITY_SQL = f"""SELECT trim(DUID) AS DUID, BIDTYPE, SETTLEMENTDATE, count(DISTINCT OFFERDATETIME) AS versions,
       count(*) AS rows, count(CASE WHEN {ts_sql('OFFERDATETIME')} > {ts_sql('INTERVAL_DATETIME')} THEN 1 END) AS late_rows
FROM bid_per_offer GROUP BY ALL"""

FORECAST_ERROR_BY_UNIT_SQL = with_views("intermittent_forecast", "scada_demand", extra=(BEST_FORECAST_CTE,)) + """SELECT fc.DUID, CAST(fc.timestamp AS DATE) AS date, count(*) AS n,
       avg(abs(fc.FORECAST_POE50 - m.measured)) AS mae, avg(fc.FORECAST_POE50 - m.measured) AS bias
FROM fc JOIN (SELECT DUID, timestamp, avg(SCADA_VALUE) AS measured FROM f_scada_demand
              WHERE timestamp IS NOT NULL GROUP BY ALL HAVING avg(SCADA_VALUE) IS NOT NULL) m
  ON fc.DUID = m.DUID AND fc.timestamp = m.timestamp
WHERE fc.FORECAST_POE50 IS NOT NULL GROUP BY ALL"""

OUTAGE_DURATIONS_SQL = with_views("outage_detail") + """SELECT SUBSTATIONID,
  count(CASE WHEN fin THEN 1 END) AS finished,
  coalesce(sum(CASE WHEN fin THEN mins END), 0) AS total_minutes,
  max(CASE WHEN fin THEN mins END) AS max_minutes,
  count(CASE WHEN ACTUAL_START IS NOT NULL AND ACTUAL_ENDTIME IS NULL THEN 1 END) AS open,
  count(CASE WHEN ACTUAL_END < ACTUAL_START THEN 1 END) AS bad
FROM (SELECT *, ACTUAL_START IS NOT NULL AND ACTUAL_END IS NOT NULL AND ACTUAL_END >= ACTUAL_START AS fin,
             epoch(ACTUAL_END - ACTUAL_START) / 60.0 AS mins FROM f_outage_detail)
GROUP BY ALL"""

BINDING_CONSTRAINTS_DAILY_SQL = with_views("constraint_solution") + """SELECT CONSTRAINTID, CAST(timestamp AS DATE) AS date,
  count(DISTINCT CASE WHEN MARGINALVALUE IS NOT NULL AND MARGINALVALUE <> 0 THEN timestamp END) AS binding_intervals,
  coalesce(sum(MARGINALVALUE), 0) AS marginal_sum, max(VIOLATIONDEGREE) AS max_violation
FROM f_constraint_solution WHERE timestamp IS NOT NULL GROUP BY ALL"""

GENERATION_BY_FUEL_BINS_SQL = with_views("unit_solution") + f"""SELECT REGIONID, FuelType, {_BIN} AS bin, CAST({_BIN} AS DATE) AS date,
  coalesce(sum(TOTALCLEARED), 0) AS MW
FROM f_unit_solution WHERE timestamp IS NOT NULL GROUP BY ALL"""

APPROX_RRP_PERCENTILES_SQL = with_views("dispatch_region") + """SELECT REGIONID, date, count(*) AS n,
  max(CASE WHEN rk = ceil(0.05 * cnt) THEN RRP END) AS p05,
  max(CASE WHEN rk = ceil(0.5 * cnt) THEN RRP END) AS p50,
  max(CASE WHEN rk = ceil(0.95 * cnt) THEN RRP END) AS p95
FROM (SELECT REGIONID, CAST(timestamp AS DATE) AS date, RRP,
             row_number() OVER (PARTITION BY REGIONID, CAST(timestamp AS DATE) ORDER BY RRP) AS rk,
             count(*) OVER (PARTITION BY REGIONID, CAST(timestamp AS DATE)) AS cnt
      FROM f_dispatch_region WHERE timestamp IS NOT NULL AND RRP IS NOT NULL)
GROUP BY ALL"""

APPROX_DISTINCT_BIDDING_UNITS_SQL = with_views("bid_per_offer") + """SELECT REGIONID, CAST(timestamp AS DATE) AS date,
  count(DISTINCT DUID) AS units, count(*) AS rows
FROM f_bid_per_offer WHERE timestamp IS NOT NULL GROUP BY ALL"""

LATEST_OFFER_PER_INTERVAL_SQL = f"""WITH {UNIT_MAP_CTE},
r AS (
  SELECT CASE WHEN um.DUID IS NOT NULL THEN um.REGIONID END AS REGIONID, trim(t.DUID) AS DUID,
         t.OFFERDATETIME, t.FILE_NAME, {nn("t.MAXAVAIL")} AS MAXAVAIL,
         {" + ".join(f"coalesce({nn(f't.BANDAVAIL{k}')}, 0)" for k in range(1, 11))} AS total_avail,
         {ts_sql("t.INTERVAL_DATETIME")} AS timestamp, {ts_sql("t.OFFERDATETIME")} AS offered
  FROM bid_per_offer t LEFT JOIN um ON trim(t.DUID) = um.DUID
  WHERE t.BIDTYPE = 'ENERGY' AND t.DIRECTION = 'GEN')
SELECT DUID, timestamp, REGIONID, OFFERDATETIME, MAXAVAIL, total_avail FROM (
  SELECT DISTINCT ON (DUID, timestamp) * FROM r
  WHERE timestamp IS NOT NULL AND offered IS NOT NULL AND offered <= timestamp
  ORDER BY DUID, timestamp, offered DESC, FILE_NAME DESC NULLS LAST, MAXAVAIL DESC NULLS LAST, total_avail DESC,
           OFFERDATETIME DESC NULLS LAST, REGIONID DESC NULLS LAST)"""


def unit_offer_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of each unit's offered capacity that was dispatched.

    Offered is the sum of the capped band volumes of an interval, over all
    offer versions; cleared is the sum of its dispatch results. Only intervals
    with both count.
    """
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    offered = cap_top_band_query(spark, folder).groupBy("DUID", "timestamp").agg(total("MW").alias("offered"))
    dispatched = MarketData(spark, folder).filtered("unit_solution").groupBy("DUID", "timestamp").agg(total("TOTALCLEARED").alias("cleared"))
    return offered.join(dispatched, ["DUID", "timestamp"]).groupBy("DUID", market_date("timestamp").alias("date")).agg(
        F.count("*").alias("intervals"),
        F.avg("offered").alias("mean_offered"),
        F.avg("cleared").alias("mean_cleared"),
        (F.sum("cleared") / F.nullif(F.sum("offered"), F.lit(0.0))).alias("utilisation"),
    )
