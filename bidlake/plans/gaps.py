"""Intervals that the market tables lack, to find missing reports before an analysis relies on them.

The times of day at which a unit or region has rows are the bits of five long
numbers, combined by OR. So a day of any number of rows is one small row, and
what is missing follows from the bits alone, without a row for each interval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.timecols import market_date
from bidlake.plans.day_store import open_market

# Table -> what should have a row at every mark, and the minutes between marks.
WATCHED = {
    "bid_per_offer": ("DUID", 5),
    "intermittent_forecast": ("DUID", 5),
    "forecast_tracking": ("DUID", 5),
    "unit_solution": ("DUID", 5),
    "scada_demand": ("DUID", 5),
    "dispatch_region": ("REGIONID", 5),
    "operational_demand": ("REGIONID", 30),
    "rooftop_pv": ("REGIONID", 30),
}
BITS = 60  # marks in each number
NUMBERS = range(24 * 12 // BITS + 1)


def _second(time: Column) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def _shifted(places: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), places.cast("int"))


def _ones(count: Column) -> Column:
    """A number whose lowest `count` bits are set; none or all bits where `count` lies outside 0 to `BITS`."""
    return _shifted(F.least(F.greatest(count, F.lit(0)), F.lit(BITS))) - 1


def missing_marks(rows: DataFrame, entity: str, minutes: int) -> DataFrame:
    """Per `entity` and market date: marks `expected`, how many are `missing` and the first of these.

    `rows` have a `timestamp`. Marks lie `minutes` apart from midnight on,
    between the first and the last timestamp of all rows. Days without any row
    count too; repeated rows and times off the marks fill nothing.
    """
    step = minutes * 60
    timed = rows.where("timestamp is not null").select(F.col(entity).alias("entity"), "timestamp", market_date("timestamp").alias("date"))
    second = _second(F.col("timestamp"))
    mark = F.when((second % step == 0) & (F.date_trunc("second", "timestamp").cast("timestamp_ntz") == F.col("timestamp")), (second / step).cast("int"))
    bits = [F.bit_or(F.when((F.col("mark") / BITS).cast("int") == i, _shifted(F.col("mark") % BITS))).alias(f"seen{i}") for i in NUMBERS]
    seen = timed.withColumn("mark", mark).groupBy("entity", "date").agg(*bits, F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))

    span = seen.agg(F.struct(F.min("lo").alias("lo"), F.max("hi").alias("hi"))).scalar()
    days = seen.where("entity is not null").select("entity").distinct().withColumn("span", span)
    days = days.select("entity", "span", F.explode(F.sequence(market_date("span.lo"), market_date("span.hi"))).alias("date"))
    first = F.when(F.col("date") == market_date("span.lo"), F.ceil(_second(F.col("span.lo")) / step)).otherwise(0)
    last = F.when(F.col("date") == market_date("span.hi"), F.floor(_second(F.col("span.hi")) / step)).otherwise(24 * 60 // minutes - 1)
    days = days.select("entity", "date", first.alias("first"), last.alias("last")).where("first <= last")

    lacks = days.join(seen.drop("lo", "hi"), ["entity", "date"], "left")
    for i in NUMBERS:
        expected = _ones(F.col("last") + 1 - i * BITS) - _ones(F.col("first") - i * BITS)
        lacks = lacks.withColumn(f"lacks{i}", expected.bitwiseAND(F.bitwise_not(F.coalesce(f"seen{i}", F.lit(0)))))
    lacking = reduce(Column.__add__, [F.bit_count(f"lacks{i}") for i in NUMBERS])
    lowest = [F.when(F.col(f"lacks{i}") != 0, i * BITS + F.bit_count(F.col(f"lacks{i}").bitwiseAND(-F.col(f"lacks{i}")) - 1)) for i in NUMBERS]
    at = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.coalesce(*lowest) * minutes)
    return lacks.select(
        "entity", "date", (F.col("last") - F.col("first") + 1).cast("long").alias("expected"), lacking.cast("long").alias("missing"), at.alias("first_missing")
    ).where("missing > 0")


def report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a unit or region lacks intervals, for every watched table."""
    market = open_market(spark, folder)
    parts = [missing_marks(market.filtered(name), *watch).select(F.lit(name).alias("table_name"), "*") for name, watch in WATCHED.items()]
    return reduce(DataFrame.unionByName, parts)
