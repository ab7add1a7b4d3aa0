"""Capping offered band volumes at a unit's effective maximum.

Both forms work on wide rows (one row per offer, ten band columns) and only
unpivot at the end: the group values are window aggregates over
(REGIONID, DUID, timestamp), which the upstream (DUID, timestamp) exchange
already satisfies, so capping adds no shuffle and sorts 10x fewer rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions.columns import band_columns
from bidlake.functions.timecols import quote
from bidlake.operators.reshape import unpivot_bands

GROUP_KEYS = ("REGIONID", "DUID", "timestamp")


def _sum_cols(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def cap_top_band_wide(
    df: DataFrame,
    stem: str = "BANDAVAIL",
    effective: str = "effective_maxavail",
    keys: tuple[str, ...] = GROUP_KEYS,
    out_stem: str = "MW",
) -> DataFrame:
    """Add capped band columns `<out_stem>1..N` to every offer row.

    Per group: total = sum of known band MW over all its rows; top = highest
    band with MW > 0, unknown when any band MW of the group is null. Per row:
    over = total - effective; only band `top` is cut, to max(MW - over, 0),
    when over > 0, with three-valued logic (unknown -> null MW).
    """
    bands = band_columns(df, stem)
    q = {n: quote(n) for n, _ in bands}
    w = "PARTITION BY " + ", ".join(quote(k) for k in keys)
    row_total = " + ".join(f"coalesce({q[n]}, 0D)" for n, _ in bands)
    row_nulls = " + ".join(f"CAST({q[n]} IS NULL AS INT)" for n, _ in bands)
    tops = [f"CASE WHEN {q[n]} > 0 THEN {k} END" for n, k in bands]
    row_top = f"greatest({', '.join(tops)})" if len(tops) > 1 else tops[0]
    # One window operator computes all three group values (SQL text keeps plan building to a few calls).
    staged = df.selectExpr(
        "*",
        f"sum({row_total}) OVER ({w}) AS _total",
        f"max({row_nulls}) OVER ({w}) AS _nulls",
        f"max({row_top}) OVER ({w}) AS _tmax",
    )
    over = f"(_total - {quote(effective)})"
    top = "(CASE WHEN _nulls = 0 THEN _tmax END)"
    capped = []
    for n, k in bands:
        c = f"({over} > 0 AND {top} = {k})"
        capped.append(
            f"CASE WHEN {c} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {c} THEN greatest({q[n]} - {over}, 0D) "
            f"ELSE {q[n]} END AS {quote(f'{out_stem}{k}')}"
        )
    return staged.selectExpr(*[quote(c) for c in df.columns], *capped)


def cap_top_band(
    df: DataFrame,
    stem: str = "BANDAVAIL",
    effective: str = "effective_maxavail",
    keys: tuple[str, ...] = GROUP_KEYS,
    ids: tuple[str, ...] = GROUP_KEYS,
) -> DataFrame:
    """Long form of the top-band cap: one (ids..., Band, MW) row per offer band."""
    wide = cap_top_band_wide(df, stem, effective, keys, out_stem="_capped")
    return unpivot_bands(wide, list(ids), "_capped", "MW")


def cap_top_band_cascade(
    df: DataFrame,
    stem: str = "BANDAVAIL",
    effective: str = "effective_maxavail",
    keys: tuple[str, ...] = GROUP_KEYS,
) -> DataFrame:
    """Cap that empties the highest bands first until the total meets the maximum.

    Band volumes are first summed per group and band over all offer rows
    (a null anywhere makes that band's sum unknown). When the group has any
    unknown band or its effective maximum is unknown, the result is the
    top-band cap summed per band. Otherwise, with over = total - effective and
    above(b) = volume of bands above b, band b keeps max(0, MW - max(0, over - above)).
    The group's effective maximum is the smallest known one of its rows.
    """
    bands = band_columns(df, stem)
    wide = cap_top_band_wide(df, stem, effective, keys, out_stem="_capped")

    def known_sum(c: Column) -> Column:
        return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))

    agg = wide.groupBy(*keys).agg(
        *[known_sum(F.col(n)).alias(f"_b{k}") for n, k in bands],
        *[known_sum(F.col(f"_capped{k}")).alias(f"_c{k}") for _, k in bands],
        F.min(effective).alias("_eff"),
    )
    any_unknown = reduce(lambda a, b: a | b, [F.col(f"_b{k}").isNull() for _, k in bands])
    total = _sum_cols([F.coalesce(F.col(f"_b{k}"), F.lit(0.0)) for _, k in bands])
    over = total - F.col("_eff")
    out = []
    for _, k in bands:
        above_cols = [F.col(f"_b{j}") for _, j in bands if j > k]
        above = _sum_cols(above_cols) if above_cols else F.lit(0.0)
        cascade = F.greatest(F.lit(0.0), F.col(f"_b{k}") - F.greatest(F.lit(0.0), over - above))
        out.append(
            F.when(any_unknown | F.col("_eff").isNull(), F.col(f"_c{k}")).otherwise(cascade).alias(f"MW{k}")
        )
    capped = agg.select(*keys, *out)
    return unpivot_bands(capped, list(keys), "MW", "MW")
