"""Per-table filter rules: row filter, unit enrichment, typed projection, timestamps.

Each raw report table has one `TableRule`. `apply_rule` runs, in order: the
row filter, unit enrichment (tables with DUID), the projection with declared
types, and the market-time timestamp columns. Every step is a row-wise
expression, so a rule is a map-only plan apart from the broadcast unit lookup.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions.timecols import dispatch_interval_sql, market_ts_sql, quote
from bidlake.operators.enrich import enrich_units


class MissingColumnsError(ValueError):
    """A strict rule met a table without one of its mandatory columns."""


@dataclass(frozen=True)
class Wanted:
    """An output column: its name, accepted source spellings and declared type."""

    name: str
    dtype: str = "string"
    sources: tuple[str, ...] = ()

    def candidates(self) -> tuple[str, ...]:
        return self.sources or (self.name,)


@dataclass(frozen=True)
class TimestampSpec:
    """A derived market-time column and the column it is read from.

    kind 'text' parses 'yyyy/MM/dd HH:mm:ss'; kind 'interval' reads a dispatch
    interval number with `offset_minutes`. `bad_when_null_source` says whether
    a null source text counts as a bad row for the validation side output.
    """

    out: str
    source: str
    kind: str = "text"
    offset_minutes: int = 0
    bad_when_null_source: bool = True

    def expr(self) -> Column:
        return F.expr(self.sql())

    def sql(self) -> str:
        if self.kind == "interval":
            return dispatch_interval_sql(quote(self.source), self.offset_minutes)
        return market_ts_sql(quote(self.source))


@dataclass(frozen=True)
class TableRule:
    """How one raw report table is filtered, typed and timestamped."""

    raw_name: str
    report_name: str
    wanted: tuple[Wanted, ...]
    timestamps: tuple[TimestampSpec, ...]
    predicate: Callable[[], Column] | None = None
    strict: bool = False
    enrich: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def output_columns(self) -> list[str]:
        return [w.name for w in self.wanted] + [t.out for t in self.timestamps]


def _bands(stem: str) -> tuple[Wanted, ...]:
    return tuple(Wanted(f"{stem}{k}", "double", (f"{stem}{k}", f"{stem}_{k}")) for k in range(1, 11))


def _unit_cols() -> tuple[Wanted, ...]:
    return (Wanted("REGIONID"), Wanted("DUID"), Wanted("FuelType"))


def _energy_gen() -> Column:
    return (F.col("BIDTYPE") == "ENERGY") & (F.col("DIRECTION") == "GEN")


RULES: dict[str, TableRule] = {
    "bid_day_offer": TableRule(
        "bid_day_offer",
        "BIDDAYOFFER_D",
        _unit_cols() + (Wanted("SETTLEMENTDATE"),) + _bands("PRICEBAND"),
        (TimestampSpec("timestamp", "SETTLEMENTDATE"),),
        predicate=_energy_gen,
    ),
    "bid_per_offer": TableRule(
        "bid_per_offer",
        "BIDPEROFFER_D",
        _unit_cols()
        + (
            Wanted("INTERVAL_DATETIME"),
            Wanted("DIRECTION"),
            Wanted("MAXAVAIL", "double"),
            Wanted("PASAAVAILABILITY", "double", ("PASAAVAILABILITY", "PASAAVAILIBILITY")),
            Wanted("ENERGYLIMIT", "double"),
        )
        + _bands("BANDAVAIL"),
        (TimestampSpec("timestamp", "INTERVAL_DATETIME"),),
        predicate=_energy_gen,
    ),
    "scada_demand": TableRule(
        "scada_demand",
        "DEMAND",
        _unit_cols() + (Wanted("RUN_DATETIME"), Wanted("SCADA_VALUE", "double")),
        (TimestampSpec("timestamp", "RUN_DATETIME"),),
        predicate=lambda: F.col("SCADA_TYPE") == "LOCL",
    ),
    "intermittent_run": TableRule(
        "intermittent_run",
        "INTERMITTENT_DS_RUN",
        _unit_cols() + (Wanted("RUN_DATETIME"), Wanted("ORIGIN")),
        (TimestampSpec("timestamp", "RUN_DATETIME"),),
    ),
    "intermittent_forecast": TableRule(
        "intermittent_forecast",
        "INTERMITTENT_DS_PRED",
        _unit_cols()
        + (
            Wanted("INTERVAL_DATETIME"),
            Wanted("ORIGIN"),
            Wanted("FORECAST_MEAN", "double"),
            Wanted("FORECAST_POE50", "double"),
            Wanted("FORECAST_PRIORITY", "int"),
            Wanted("OFFERDATETIME"),
        ),
        (TimestampSpec("timestamp", "INTERVAL_DATETIME"),),
    ),
    "forecast_tracking": TableRule(
        "forecast_tracking",
        "INTERMITTENT_FORECAST_TRK",
        _unit_cols() + (Wanted("SETTLEMENTDATE"), Wanted("ORIGIN"), Wanted("FORECAST_PRIORITY", "int")),
        (TimestampSpec("timestamp", "SETTLEMENTDATE"),),
    ),
    "operational_demand": TableRule(
        "operational_demand",
        "OPERATIONAL_DEMAND",
        (Wanted("REGIONID"), Wanted("INTERVAL_DATETIME"), Wanted("OPERATIONAL_DEMAND", "double")),
        (TimestampSpec("timestamp", "INTERVAL_DATETIME"),),
        enrich=False,
    ),
    "rooftop_pv": TableRule(
        "rooftop_pv",
        "ROOFTOP",
        (
            Wanted("REGIONID"),
            Wanted("INTERVAL_DATETIME"),
            Wanted("POWERMEAN", "double"),
            Wanted("POWERPOE50", "double"),
        ),
        (TimestampSpec("timestamp", "INTERVAL_DATETIME"),),
        strict=True,
        enrich=False,
    ),
    "unit_solution": TableRule(
        "unit_solution",
        "UNIT_SOLUTION",
        _unit_cols()
        + (Wanted("DISPATCHINTERVAL", "bigint"), Wanted("AVAILABILITY", "double"), Wanted("TOTALCLEARED", "double")),
        (TimestampSpec("timestamp", "DISPATCHINTERVAL", "interval", offset_minutes=245),),
    ),
    "constraint_solution": TableRule(
        "constraint_solution",
        "CONSTRAINT",
        _unit_cols()
        + (
            Wanted("DISPATCHINTERVAL", "bigint"),
            Wanted("CONSTRAINTID"),
            Wanted("RHS", "double"),
            Wanted("MARGINALVALUE", "double"),
            Wanted("VIOLATIONDEGREE", "double"),
            Wanted("LHS", "double"),
        ),
        (TimestampSpec("timestamp", "DISPATCHINTERVAL", "interval", offset_minutes=0),),
    ),
    "outage_detail": TableRule(
        "outage_detail",
        "OUTAGEDETAIL",
        (Wanted("SUBSTATIONID"), Wanted("ACTUAL_STARTTIME"), Wanted("ACTUAL_ENDTIME")),
        (
            TimestampSpec("ACTUAL_START", "ACTUAL_STARTTIME"),
            TimestampSpec("ACTUAL_END", "ACTUAL_ENDTIME", bad_when_null_source=False),
        ),
        strict=True,
        enrich=False,
    ),
    "dispatch_region": TableRule(
        "dispatch_region",
        "DREGION",
        (Wanted("SETTLEMENTDATE"), Wanted("REGIONID"))
        + tuple(
            Wanted(c, "double")
            for c in (
                "RRP",
                "TOTALDEMAND",
                "DEMANDFORECAST",
                "DISPATCHABLEGENERATION",
                "DISPATCHABLELOAD",
                "NETINTERCHANGE",
                "AVAILABLEGENERATION",
                "INITIALSUPPLY",
            )
        ),
        (TimestampSpec("timestamp", "SETTLEMENTDATE"),),
        enrich=False,
    ),
}

# Tables the rule set knows under their market report names.
REPORT_TO_RULE = {rule.report_name: name for name, rule in RULES.items()}


def _typed_sql(source: str, dtype: str) -> str:
    q = quote(source)
    if dtype == "double":
        return f"nanvl(try_cast({q} AS DOUBLE), CAST(NULL AS DOUBLE))"
    if dtype == "string":
        return f"CAST({q} AS STRING)"
    return f"try_cast({q} AS {dtype.upper()})"


def resolve_columns(df: DataFrame, rule: TableRule) -> list[tuple[Wanted, str]]:
    """Pick, for each wanted column, the first source spelling present.

    Lenient rules drop wanted columns that are absent; strict rules raise.
    """
    present = set(df.columns)
    picked, missing = [], []
    for w in rule.wanted:
        src = next((c for c in w.candidates() if c in present), None)
        if src is None:
            if not (rule.enrich and w.name in ("REGIONID", "FuelType")):
                missing.append(w.name)
            continue
        picked.append((w, src))
    if rule.strict and missing:
        raise MissingColumnsError(f"{rule.report_name} lacks mandatory columns {missing}")
    return picked


def apply_rule(
    df: DataFrame,
    rule: TableRule,
    unit_map: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Filter, enrich, project and timestamp one raw table.

    `keep` names raw columns carried through unchanged after the rule's own
    columns (for example FILE_NAME for per-file bookkeeping).
    """
    resolve_columns(df, rule)
    out = df.where(rule.predicate()) if rule.predicate is not None else df
    if rule.enrich and unit_map is not None and "DUID" in out.columns:
        out = enrich_units(out, unit_map)
    picked = resolve_columns(out, rule)
    present = set(out.columns)
    # One projection call with SQL text: the whole typed select is built in a single step.
    exprs = [f"{_typed_sql(src, w.dtype)} AS {quote(w.name)}" for w, src in picked]
    exprs += [f"{t.sql()} AS {quote(t.out)}" for t in rule.timestamps if t.source in present]
    exprs += [quote(k) for k in keep if k in present]
    missing_ts = [t.source for t in rule.timestamps if t.source not in present]
    if rule.strict and missing_ts:
        raise MissingColumnsError(f"{rule.report_name} lacks timestamp source {missing_ts}")
    return out.selectExpr(*exprs)


TEXT_TS_FORMAT = "%Y/%m/%d %H:%M:%S"


def window_prefilter(rule: TableRule, start, end) -> Column | None:
    """A cheap test on the raw timestamp source that every row in [start, end) passes.

    It only compares raw values (text or dispatch interval numbers), so the
    Parquet scan can skip row groups by their statistics, and the exact
    market-time filter then parses far fewer rows. Texts starting below '0'
    (leading spaces) are always kept, as trimming may still make them valid.
    """
    t = rule.timestamps[0]
    src = F.col(t.source)
    if t.kind == "text":
        lo, hi = start.strftime(TEXT_TS_FORMAT), end.strftime(TEXT_TS_FORMAT)
        return ((src >= lo) & (src < hi)) | (src < "0")
    # Interval numbers: a trading date d with period p (0..999) ends at d + offset + (p - 1) x 5 min.
    first = (start - dt.timedelta(minutes=t.offset_minutes + 998 * 5)).date()
    last = (end - dt.timedelta(minutes=t.offset_minutes - 5)).date()
    lo, hi = int(first.strftime("%Y%m%d")) * 1000, (int(last.strftime("%Y%m%d")) + 1) * 1000
    return (src >= lo) & (src < hi)


def bad_timestamp_counts(df: DataFrame, rule: TableRule, file_col: str = "FILE_NAME") -> DataFrame | None:
    """Per (file, source column): rows whose market-time column could not be read.

    Runs over the rows the rule keeps. A row is bad for a timestamp column
    when the derived value is null; for columns with `bad_when_null_source`
    off, only non-null text that fails to parse counts. `null_source` counts
    bad rows whose text was null or empty.
    """
    kept = df.where(rule.predicate()) if rule.predicate is not None else df
    parts = []
    for t in rule.timestamps:
        if t.source not in kept.columns:
            continue
        src = F.col(t.source)
        derived = t.expr()
        empty = src.isNull() | (F.trim(src.cast("string")) == "")
        bad = derived.isNull() if t.bad_when_null_source else (src.isNotNull() & derived.isNull())
        parts.append(
            kept.where(bad)
            .groupBy(F.col(file_col).alias("FILE_NAME"))
            .agg(F.count(F.lit(1)).alias("bad_rows"), F.count(F.when(empty, 1)).alias("null_source"))
            .select(
                F.lit(rule.raw_name).alias("table_name"),
                "FILE_NAME",
                F.lit(t.source).alias("column_name"),
                "bad_rows",
                "null_source",
            )
        )
    if not parts:
        return None
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
