"""Merit-order bid stacks and the price at which a stack meets demand.

The cumulative window is always partitioned by the stack's instant (and
region, for bulk runs), so a window partition holds at most
(fuels x prices x bands) blocks and never the whole table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlake.functions.columns import band_columns
from bidlake.operators.reshape import unpivot_bands


def parse_regions(region: str | list[str] | None) -> list[str] | None:
    """'all' (any case) or None means every region; text is split at commas with optional spaces."""
    if region is None:
        return None
    if isinstance(region, (list, tuple)):
        return list(region)
    if region.strip().lower() == "all":
        return None
    return re.split(r",\s*", region)


def region_filter(df: DataFrame, regions: list[str] | None, col: str = "REGIONID") -> DataFrame:
    """Keep rows of the chosen regions; None keeps every row, null regions included."""
    return df if regions is None else df.where(F.col(col).isin(regions))


def band_mean_prices(bidday: DataFrame, keys: tuple[str, ...] = ("REGIONID", "DUID"), stem: str = "PRICEBAND") -> DataFrame:
    """Mean offer price of each band per unit, long form (keys..., Band, Price).

    Averages the ten wide columns first (partial aggregation, one row per
    unit), then unpivots the small result.
    """
    bands = band_columns(bidday, stem)
    means = bidday.groupBy(*keys).agg(*[F.avg(n).alias(f"_price{k}") for n, k in bands])
    return unpivot_bands(means, list(keys), "_price", "Price")


def band_mean_prices_wide(bidday: DataFrame, keys: tuple[str, ...] = ("REGIONID", "DUID"), stem: str = "PRICEBAND") -> DataFrame:
    """Mean of each band price per key, kept wide: (keys..., _price1.._priceN)."""
    bands = band_columns(bidday, stem)
    return bidday.groupBy(*keys).agg(*[F.avg(n).alias(f"_price{k}") for n, k in bands])


def price_blocks(capped_wide: DataFrame, prices_wide: DataFrame, on: list, ids: list[str]) -> DataFrame:
    """Join capped offers to band prices while both are wide, then unpivot (ids..., Band, MW, Price).

    Joining ten bands per row before the unpivot shuffles 10x fewer rows than
    joining band rows; equal to an inner join on (keys, Band).
    """
    joined = capped_wide.join(prices_wide, on, "inner")
    bands = sorted(int(c[len("_capped"):]) for c in capped_wide.columns if c.startswith("_capped"))
    triples = ", ".join(f"{k}, `_capped{k}`, `_price{k}`" for k in bands)
    return joined.select(*[F.col(c) for c in ids], F.expr(f"stack({len(bands)}, {triples}) as (Band, MW, Price)")).withColumn(
        "Band", F.col("Band").cast("int")
    )


def stack_order(partition: tuple[str, ...]) -> Window:
    """Stack order inside one instant: Price, FuelType (null last), Band, all ascending."""
    return Window.partitionBy(*partition).orderBy(
        F.col("Price").asc_nulls_last(), F.col("FuelType").asc_nulls_last(), F.col("Band").asc()
    )


def stack_order_key() -> Column:
    """Sortable struct equal to the stack order, for min_by over blocks."""
    return F.struct(
        F.col("Price"), F.col("FuelType").isNull().alias("_fuel_null"), F.col("FuelType"), F.col("Band")
    )


def merit_order(blocks: DataFrame, partition: tuple[str, ...] = ("timestamp",), block_agg: str = "mean") -> DataFrame:
    """Aggregate like blocks and add the running volume per instant.

    `blocks` holds (partition..., FuelType, Price, Band, MW) rows. Blocks with
    the same fuel, price and band are merged by mean (or sum); CumVol is the
    running sum of MW in stack order; xmin / xmax are the block edges.
    """
    agg = F.avg("MW") if block_agg == "mean" else F.sum("MW")
    merged = blocks.groupBy(*partition, "FuelType", "Price", "Band").agg(agg.alias("MW"))
    running = stack_order(partition).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        merged.withColumn("CumVol", F.sum("MW").over(running))
        .withColumn("xmin", F.col("CumVol") - F.col("MW"))
        .withColumn("xmax", F.col("CumVol"))
    )


def crossing(stack: DataFrame, demand: DataFrame, partition: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Per instant of the stack: demand and the price of the first block whose CumVol reaches it.

    `demand` holds (partition..., demand). Instants without demand rows get a
    null demand and a null price. Also returns the stack's total volume
    (`stack_mw`) and the fuel of the price-setting block (`setter_fuel`).
    """
    keyed = stack.join(demand, list(partition), "left")
    reaches = F.col("CumVol") >= F.col("demand")
    order = F.when(reaches, stack_order_key())
    return keyed.groupBy(*partition).agg(
        F.first("demand", ignorenulls=True).alias("demand"),
        F.min_by(F.col("Price"), order).alias("marg_price"),
        F.min_by(F.col("FuelType"), order).alias("setter_fuel"),
        F.max(F.when(reaches, F.lit(True))).alias("_set"),
        F.max("CumVol").alias("stack_mw"),
    )


def clearing_label(price: Column, demand: Column) -> Column:
    """Chart label '$<price>/MWh / <demand> MW': price to 1 decimal, demand to a whole MW.

    Rounding is half-to-even (`bround`), and whole prices print without a
    decimal part; an unknown price prints as an empty text.
    """
    price_text = F.regexp_replace(F.bround(price, 1).cast("string"), r"\.0$", "")
    demand_text = F.bround(demand, 0).cast("bigint").cast("string")
    return F.concat(F.lit("$"), F.coalesce(price_text, F.lit("")), F.lit("/MWh / "), demand_text, F.lit(" MW"))


def log_price(price: Column) -> Column:
    """log10 of a price for a logarithmic price axis; prices <= 0 cannot be drawn and give null."""
    return F.when(price > 0, F.log10(price))
