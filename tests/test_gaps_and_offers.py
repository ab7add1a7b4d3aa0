"""Gaps, rebid shifts and revenue against plain Python over the same filtered rows."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from bidlake.functions.timecols import parse_market_ts
from bidlake.operators.cap import cap_top_band_cascade
from bidlake.operators.enrich import load_unit_map_csv
from bidlake.plans import filter_job
from bidlake.plans.gaps import WATCHED, missing_marks, report_gaps
from bidlake.plans.market import MarketData
from bidlake.plans.offers import rebid_price_shift, unit_revenue_daily
from tests.helpers import data_dir

BANDS = range(1, 11)


def gaps_of(rows: list[tuple], minutes: int) -> set[tuple]:
    """Missing marks per entity and date, from the full grid of marks."""
    rows = [(entity, time) for entity, time in rows if time is not None]
    low, high = min(time for _, time in rows), max(time for _, time in rows)
    grid, mark = defaultdict(list), dt.datetime.combine(low.date(), dt.time())
    while mark <= high:
        if mark >= low:
            grid[mark.date()].append(mark)
        mark += dt.timedelta(minutes=minutes)
    seen, out = set(rows), set()
    for entity in {entity for entity, _ in rows if entity is not None}:
        for date, marks in grid.items():
            missing = [mark for mark in marks if (entity, mark) not in seen]
            if missing:
                out.add((entity, date, len(marks), len(missing), missing[0]))
    return out


def test_gaps_equal_those_of_the_full_grid(spark):
    folder = data_dir("odd")
    market, want = MarketData(spark, folder), set()
    for name, (entity, minutes) in WATCHED.items():
        want |= {(name, *gap) for gap in gaps_of([tuple(row) for row in market.filtered(name).select(entity, "timestamp").collect()], minutes)}
    assert {tuple(row) for row in report_gaps(spark, folder).collect()} == want


def test_days_without_rows_and_times_off_the_marks_are_gaps(spark):
    times = [("A", "2025-06-01 23:52:30"), ("A", "2025-06-01 23:55:00"), ("A", "2025-06-04 00:05:00"), ("B", "2025-06-02 12:00:01"), (None, "2025-06-04 00:11:00"), ("B", None)]
    rows = [(entity, time and dt.datetime.fromisoformat(time)) for entity, time in times]
    got = missing_marks(spark.createDataFrame(rows, "DUID string, timestamp timestamp_ntz"), "DUID", 5)
    assert {tuple(row) for row in got.collect()} == gaps_of(rows, 5)
    assert got.where("entity = 'A' and expected = 288 and missing = 288").count() == 2


def close(rows: dict) -> dict:
    return {key: tuple(pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in values) for key, values in rows.items()}


def test_rebid_shift_equals_plain_python(spark):
    folder = data_dir("odd")
    market = MarketData(spark, folder)
    offers = market.filtered("bid_per_offer", keep=("OFFERDATETIME",)).withColumn("offered", parse_market_ts("OFFERDATETIME"))
    versions, prices = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for row in offers.where("offered <= timestamp").collect():
        versions[row.DUID, row.timestamp][row.offered].append(row)
    for row in market.filtered("bid_day_offer").where("timestamp is not null").collect():
        prices[row.DUID, row.timestamp.date()].append(row)
    known = lambda rows, name: [row[name] for row in rows if row[name] is not None]
    days = defaultdict(list)
    for (unit, time), offered in versions.items():
        if len(offered) > 1:
            priced = [k for k in BANDS if known(prices[unit, time.date()], f"PRICEBAND{k}")]
            days[unit, time.date()].append([{k: mean(known(offered[at], f"BANDAVAIL{k}") or [0]) for k in priced} for at in (min(offered), max(offered))])
    want = {}
    for (unit, date), intervals in days.items():
        volumes, paid = [], []
        for end in (0, 1):
            mw = sum(sum(interval[end].values()) for interval in intervals)
            worth = sum(value * mean(known(prices[unit, date], f"PRICEBAND{k}")) for interval in intervals for k, value in interval[end].items())
            volumes.append(float(mw / len(intervals)))
            paid.append(worth / mw if mw else None)
        want[unit, date] = (len(intervals), *volumes, *paid)
    assert want and {(row.DUID, row.date): tuple(row)[2:] for row in rebid_price_shift(spark, folder).collect()} == close(want)


def test_revenue_equals_plain_python(spark):
    folder = data_dir("odd")
    market = MarketData(spark, folder)
    output, prices, days = defaultdict(list), defaultdict(list), defaultdict(list)
    for row in market.filtered("dispatch_region", keep=("INTERVENTION",)).where("INTERVENTION = 0 and timestamp is not null and RRP is not null").collect():
        prices[row.REGIONID, row.timestamp].append(row.RRP)
    for row in market.filtered("unit_solution", keep=("INTERVENTION",)).where("INTERVENTION = 0 and timestamp is not null and TOTALCLEARED is not null").collect():
        output[row.DUID, row.REGIONID, row.FuelType, row.timestamp].append(row.TOTALCLEARED)
    for (unit, region, fuel, time), mw in output.items():
        if region is not None and prices[region, time]:
            days[unit, time.date(), region, fuel].append((mean(mw), mean(prices[region, time])))
    want = {}
    for key, both in days.items():
        made = sum(mw for mw, _ in both if mw > 0)
        captured = sum(mw * rrp for mw, rrp in both if mw > 0) / made if made else None
        want[key] = (len(both), made / 12, sum(mw * rrp for mw, rrp in both) / 12, captured, mean(rrp for _, rrp in both))
    assert want and {tuple(row)[:4]: tuple(row)[4:] for row in unit_revenue_daily(spark, folder).collect()} == close(want)


def test_unit_list_from_csv_keeps_the_first_line(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "units.csv")
    with open(path, "w", encoding="utf-8") as file:  # made up for this test
        file.write('STATION,FuelType,DUID,REGIONID\n"A ""big"", one\nhere",Wind - Wind , U1,R1\nx,,U2,\ny,Gas,U1,R9\nz,Gas,"U2",R2\n,,,\nw,Gas,u1,R3\n')
    got = {tuple(row) for row in load_unit_map_csv(spark, path).collect()}
    assert got == {("U1", "R1", "Wind - Wind"), ("U2", None, None), ("u1", "R3", "Gas")}


def test_filter_job_goes_on_when_no_row_survives(spark):
    raw, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    fields = "DUID string, SCADA_TYPE string, RUN_DATETIME string, SCADA_VALUE double, FILE_NAME string"
    spark.createDataFrame([("U1", "ELAV", "2025/06/02 10:00:00", 1.0, "a")], fields).write.parquet(f"{raw}/scada_demand")
    spark.createDataFrame([(1, "U1", "R1", "Gas")], "line_no long, DUID string, REGIONID string, FuelType string").write.parquet(f"{raw}/unit_map")
    assert filter_job.run_filtering(spark, raw, out).isEmpty()
    spark.createDataFrame([("U1", "LOCL", "2025/13/02 10:00:00", 1.0, "b")], fields).write.mode("append").parquet(f"{raw}/scada_demand")
    assert [tuple(row) for row in filter_job.run_filtering(spark, raw, out).collect()] == [("scada_demand", "b", 1)]
    assert [tuple(row) for row in filter_job.read_bad_rows(spark, out).collect()] == [("scada_demand", "b", "RUN_DATETIME", 1, 0)]


def test_cascade_takes_the_smallest_known_maximum(spark):
    fields = ["REGIONID string, DUID string, timestamp timestamp_ntz, effective_maxavail double", *(f"BANDAVAIL{k} double" for k in BANDS)]
    row = lambda eff, *mw: ("R1", "U1", dt.datetime(2025, 6, 2), eff, *mw, *[0.0] * 7)
    offers = spark.createDataFrame([row(70.0, 90.0, 0.0, 10.0), row(None, 0.0, 0.0, 0.0)], ", ".join(fields))
    capped = cap_top_band_cascade(offers).where(F.col("Band") <= 3).orderBy("Band")
    assert [r.MW for r in capped.collect()] == [70.0, 0.0, 0.0]
