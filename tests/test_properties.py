"""Properties that hold on whole tables: monotone stacks, unpivot keeps totals, repeatable runs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from bidlake.operators.reshape import unpivot_bands
from bidlake.plans import bidstack, filtered

from tests.helpers import data_dir


def test_stack_volume_never_decreases_in_stack_order(spark):
    stack = bidstack.bid_stack_day(spark, data_dir("odd"))
    order = Window.partitionBy("timestamp").orderBy(
        F.col("Price").asc_nulls_last(), F.col("FuelType").asc_nulls_last(), F.col("Band")
    )
    steps = stack.withColumn("_prev", F.lag("CumVol").over(order))
    assert stack.where(F.col("MW") < 0).count() == 0
    assert steps.where(F.col("_prev") > F.col("CumVol") + 1e-9).count() == 0
    assert steps.where(F.abs(F.col("xmax") - F.col("xmin") - F.col("MW")) > 1e-6).count() == 0


def test_unpivot_keeps_band_totals(spark):
    bids = filtered.filter_bid_per_offer(spark, data_dir("odd"))
    wide_total = bids.select(
        F.sum(sum(F.coalesce(F.col(f"BANDAVAIL{k}"), F.lit(0.0)) for k in range(1, 11))).alias("t")
    ).first()["t"]
    long = unpivot_bands(bids.withColumn("_row", F.monotonically_increasing_id()), ["_row"], "BANDAVAIL", "MW")
    assert long.count() == 10 * bids.count()
    assert abs(long.agg(F.sum("MW")).first()[0] - wide_total) < 1e-6 * max(1.0, abs(wide_total))


def test_clearing_price_reaches_demand(spark):
    folder = data_dir("odd")
    stack = bidstack.bid_stack_day(spark, folder)
    points = bidstack.clearing_point_day(spark, folder).where(F.col("marg_price").isNotNull())
    joined = points.join(stack, "timestamp")
    # Every block priced below the crossing price ends before the demand is met.
    early = joined.where((F.col("Price") < F.col("marg_price")) & (F.col("CumVol") >= F.col("demand")))
    assert early.count() == 0


def test_binned_and_mean_options_average_interval_totals(spark):
    from bidlake.plans.seasonality import Season

    season = Season(spark, data_dir("odd"))
    per_interval = season.availability_curve().withColumn("bin", F.expr("timestampadd(MINUTE, -(minute(ts) % 30), ts)"))
    brute = per_interval.groupBy("bin").agg(F.avg("Avail_MW").alias("expected"))
    binned = season.availability_curve(bin_minutes=30)
    joined = binned.join(brute, binned["ts"] == brute["bin"])
    assert joined.count() == binned.count() == brute.count()
    assert joined.where(F.abs(F.col("Avail_MW") - F.col("expected")) > 1e-6).count() == 0
    summed = season.renewable_split().select("ts", F.col("Renewable_MW").alias("s"))
    meaned = season.renewable_split(agg="mean").select("ts", F.col("Renewable_MW").alias("m"))
    both = summed.join(meaned, "ts")
    assert both.count() == summed.count()
    assert both.where(F.col("m") > F.col("s") + 1e-6).count() == 0
