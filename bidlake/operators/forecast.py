"""Choice of one wind / solar forecast per unit and interval, and the usable maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_forecast(
    fc: DataFrame,
    keys: tuple[str, ...] = ("DUID", "timestamp"),
    priority: str = "FORECAST_PRIORITY",
    recency: str = "OFFERDATETIME",
    strict: bool = False,
    mode: str = "conjunction",
) -> DataFrame:
    """Keep forecasts of the highest priority that are also the latest submitted.

    Both maxima are taken over the whole (unit, interval) group, so a group
    whose top-priority row is not the newest yields no row. Default mode
    ignores nulls in the maxima and keeps one row per group, choosing the
    smallest ORIGIN then smallest FORECAST_POE50 (null last). `strict` voids a
    group holding any null priority or offer time and keeps every tied row.

    `mode="lexicographic"` instead takes the first row by (priority desc,
    offer time desc, ORIGIN, FORECAST_POE50 null last), so every group with a
    known priority yields a row ("highest priority, then most recent").

    One shuffle on the group keys; groups hold a handful of rows each.
    """
    w = Window.partitionBy(*keys)
    # Rows in (priority desc, offer time desc, ORIGIN, POE50 null last) order: the first row holds
    # the group's highest priority and, among those, the latest offer time and the declared tie order.
    ordered = w.orderBy(
        F.col(priority).desc_nulls_last(),
        F.col(recency).desc_nulls_last(),
        F.col("ORIGIN").asc_nulls_last(),
        F.col("FORECAST_POE50").asc_nulls_last(),
    )
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    timed = fc.where(F.col(keys[-1]).isNotNull())
    if mode == "lexicographic":
        ranked = timed.where(F.col(priority).isNotNull())
        return ranked.withColumn("_pick", F.row_number().over(ordered)).where(F.col("_pick") == 1).drop("_pick")
    # One window operator (one sort) computes the maxima over the whole group and the row order.
    scored = timed.select(
        "*",
        F.max(priority).over(whole).alias("_pmax"),
        F.max(recency).over(whole).alias("_omax"),
        F.row_number().over(ordered).alias("_pick"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.count(F.when(F.col(priority).isNotNull() & F.col(recency).isNotNull(), 1)).over(whole).alias("_known"),
    )
    keep = (F.col(priority) == F.col("_pmax")) & (F.col(recency) == F.col("_omax"))
    if strict:
        keep = keep & (F.col("_n") == F.col("_known"))
    else:
        keep = keep & (F.col("_pick") == 1)
    return scored.where(keep).drop("_pmax", "_omax", "_pick", "_n", "_known")


def effective_max(forecast: Column, max_avail: Column) -> Column:
    """The offered maximum lowered to the forecast when one exists; null without a maximum."""
    return F.when(max_avail.isNull(), F.lit(None).cast("double")).when(forecast.isNull(), max_avail).otherwise(
        F.least(forecast, max_avail)
    )
