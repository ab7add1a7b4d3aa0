"""Band reshaping: wide band columns to long (Band, value) rows and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.functions.columns import band_columns


def unpivot_bands(df: DataFrame, ids: list[str], stem: str, value: str) -> DataFrame:
    """Turn `<stem>1..<stem>N` columns into rows (ids..., Band int, value); nulls kept.

    Uses one `stack` generator inside the same stage as the scan, so the
    10x row expansion never crosses a shuffle on its own.
    """
    bands = band_columns(df, stem)
    if not bands:
        raise ValueError(f"no {stem} band columns in {df.columns}")
    pairs = ", ".join(f"{k}, `{name}`" for name, k in bands)
    return df.select(*[F.col(c) for c in ids], F.expr(f"stack({len(bands)}, {pairs}) as (Band, `{value}`)")).withColumn(
        "Band", F.col("Band").cast("int")
    )


def pivot_fill(df: DataFrame, keys: list[str], pivot_col: str, values: list, value: str, fill: float = 0.0) -> DataFrame:
    """Long -> wide on `pivot_col` over an explicit value list, missing sums filled."""
    return df.groupBy(*keys).pivot(pivot_col, values).agg(F.sum(value)).na.fill(fill, subset=[str(v) for v in values])
