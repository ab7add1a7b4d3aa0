"""Access to one dataset folder: raw tables, the unit lookup and filtered tables.

Everything stays lazy but for one-row aggregates that pick default parameters
(first covered day, first region) when a caller gives none.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.columns import trimmed
from bidlake.functions.timecols import day_start, market_date, parse_market_ts
from bidlake.operators.enrich import load_unit_map
from bidlake.operators.rules import RULES, apply_rule, window_prefilter
from bidlake.plans.storage import ROWS_PER_TASK
from bidlake.sources.tables import read_raw


class MarketData:
    """Raw and filtered tables of one dataset folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._unit_map: DataFrame | None = None
        self._bounds = None

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def unit_map(self) -> DataFrame:
        if self._unit_map is None:
            self._unit_map = load_unit_map(self.raw("unit_map"))
        return self._unit_map

    def filtered(self, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rule output of raw table `name` (see `bidlake.operators.rules.RULES`)."""
        rule = RULES[name]
        raw = self.raw(name)
        if rule.enrich and "DUID" in raw.columns:
            return apply_rule(raw, rule, unit_map=self.unit_map, keep=keep)
        return apply_rule(raw, rule, keep=keep)

    def in_window(self, name: str, start: dt.datetime, end: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
        """Filtered rows of table `name` with start <= timestamp < end.

        A raw-value prefilter (pushed to the Parquet scan) comes first; the
        exact test on the parsed timestamp follows.
        """
        rule = RULES[name]
        raw = self.raw(name).where(window_prefilter(rule, start, end))
        if rule.enrich and "DUID" in raw.columns:
            rows = apply_rule(raw, rule, unit_map=self.unit_map, keep=keep)
        else:
            rows = apply_rule(raw, rule, keep=keep)
        return rows.where((F.col("timestamp") >= ntz(start)) & (F.col("timestamp") < ntz(end)))

    def on_days(self, name: str, days: list[dt.date]) -> DataFrame:
        """Filtered rows of table `name` on some market dates."""
        if not days:
            return self.filtered(name).where(F.lit(False))
        rows = self.in_window(name, day_window(min(days))[0], day_window(max(days))[1])
        return rows.where(market_date("timestamp").isin(days))

    def stored(self, name: str) -> DataFrame:
        """All rows of table `name` as they are stored."""
        return self.raw(name)

    def tasks(self, name: str) -> int | None:
        """How many tasks give each a bounded share of table `name`; None for a small table, which is left to Spark."""
        tasks = math.ceil(self.stored(name).count() / ROWS_PER_TASK)
        return tasks if tasks > self.spark.sparkContext.defaultParallelism else None

    def spread(self, name: str, *sides: DataFrame) -> list[DataFrame]:
        """`sides` dealt out by DUID and timestamp to so many tasks that each gets a bounded share of table `name`.

        Spark sizes tasks by compressed bytes. Offers are many times larger in
        memory, so on large tables its tasks would sort gigabytes. Small tables
        are left to Spark.
        """
        tasks = self.tasks(name)
        if tasks is None:
            return [*sides]
        return [side.repartition(tasks, "DUID", "timestamp") for side in sides]

    def offers(self) -> DataFrame:
        """Filtered availability offers with their OFFERDATETIME, dealt out by unit and interval."""
        return self.spread("bid_per_offer", self.filtered("bid_per_offer", keep=("OFFERDATETIME",)))[0]

    def fuels(self) -> DataFrame:
        """(DUID, FuelType) of units seen in unit dispatch results.

        Equal to the distinct pairs of the filtered dispatch results for every
        unit the lookup knows (an unknown unit has no fuel either way).
        """
        seen = self.raw("unit_solution").select(trimmed("DUID").alias("DUID")).distinct()
        return self.unit_map.join(seen, "DUID", "left_semi").select("DUID", "FuelType")

    def date_bounds(self) -> DataFrame:
        """One row: first and last day (00:00) covered by the daily price offers.

        Reads the raw offers with the rule's row filter; the unit lookup does
        not change timestamps, so it is not joined here.
        """
        rule = RULES["bid_day_offer"]
        ts = self.raw("bid_day_offer").where(rule.predicate()).select(parse_market_ts("SETTLEMENTDATE").alias("timestamp"))
        return ts.agg(day_start(F.min("timestamp")).alias("min_date"), day_start(F.max("timestamp")).alias("max_date"))

    def _bounds_row(self):
        if self._bounds is None:
            self._bounds = self.date_bounds().first()
        return self._bounds

    def first_day(self) -> dt.date | None:
        """First covered market day, used as the default day of daily views."""
        row = self._bounds_row()
        return row["min_date"].date() if row and row["min_date"] is not None else None

    def covered_days(self) -> tuple[dt.date, dt.date] | None:
        """First and last covered market days (one small aggregate, computed once)."""
        row = self._bounds_row()
        if not row or row["min_date"] is None:
            return None
        return row["min_date"].date(), row["max_date"].date()

    def first_region(self) -> str | None:
        """Alphabetically first region of the regional dispatch data, the default region."""
        row = self.filtered("dispatch_region").agg(F.min("REGIONID").alias("r")).first()
        return row["r"] if row else None


def day_window(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open market day [D 00:00, D+1 00:00)."""
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def closed_range(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Closed window [S 00:00:00, E 23:59:59]."""
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time(23, 59, 59))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_instant(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    text = str(value).strip().replace("T", " ")
    return dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00")


def ntz(value: dt.datetime):
    """A TIMESTAMP_NTZ literal, built from text so no time zone is involved."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
