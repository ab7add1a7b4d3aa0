"""Work that stays bounded per task and per arrival as tables grow."""

import datetime as dt
import os
import tempfile

import pytest

from bidlake.plans import bidstack, day_store, filter_job, market, offers, spells, storage, upserts


@pytest.fixture
def folder(spark):
    """A folder of made-up tables: two units with two offers and a forecast per interval."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = [(f"2024/03/{day} {hour:02}:{minute:02}:00", k) for k, (day, hour, minute) in enumerate((d, h, m) for d in (15, 16) for h in range(12) for m in (0, 5))]
    bands = [f"BANDAVAIL{k}" for k in range(1, 11)]
    rows = [
        (unit, "ENERGY", "GEN", at, f"2024/03/14 0{version}:00:00", 50.0, 50.0, None, *(float((k * band + version) % 40) for band in range(10)))
        for unit in ("W1", "G1") for at, k in times for version in (1, 2)
    ]
    names = ["DUID", "BIDTYPE", "DIRECTION", "INTERVAL_DATETIME", "OFFERDATETIME", "MAXAVAIL", "PASAAVAILABILITY", "ENERGYLIMIT", *bands]
    fields = ", ".join(f"{name} {'string' if k < 5 else 'double'}" for k, name in enumerate(names))
    spark.createDataFrame(rows, fields).write.parquet(f"{path}/bid_per_offer")
    prices = [(unit, "ENERGY", "GEN", f"2024/03/{day} 00:00:00", *(10.0 * band for band in range(10))) for unit in ("W1", "G1") for day in (15, 16)]
    spark.createDataFrame(
        prices, "DUID string, BIDTYPE string, DIRECTION string, SETTLEMENTDATE string, " + ", ".join(f"PRICEBAND{k} double" for k in range(1, 11))
    ).write.parquet(f"{path}/bid_day_offer")
    forecasts = [("W1", at, "CENTRAL", 30.0, 30.0 + k % 9, 1, "2024/03/14 05:00:00") for at, k in times]
    spark.createDataFrame(
        forecasts, "DUID string, INTERVAL_DATETIME string, ORIGIN string, FORECAST_MEAN double, FORECAST_POE50 double, FORECAST_PRIORITY int, OFFERDATETIME string"
    ).write.parquet(f"{path}/intermittent_forecast")
    cleared = [(unit, 20240300000 + day * 1000 + period, 60.0, 40.0) for unit in ("W1", "G1") for day in (15, 16) for period in range(1, 90)]
    spark.createDataFrame(cleared, "DUID string, DISPATCHINTERVAL bigint, AVAILABILITY double, TOTALCLEARED double").write.parquet(f"{path}/unit_solution")
    spark.createDataFrame([(1, "W1", "R1", "Wind - Wind"), (2, "G1", "R1", "Gas - OCGT")], "line_no bigint, DUID string, REGIONID string, FuelType string").write.parquet(f"{path}/unit_map")
    return path


@pytest.mark.parametrize(
    "query",
    [
        bidstack.cap_top_band_cascade_query,
        lambda spark, folder: bidstack.regional_history_crossing(market.MarketData(spark, folder)),
        bidstack.price_setting_fuel,
        bidstack.supply_headroom,
        spells.band_withdrawals,
        offers.rebid_price_shift,
        bidstack.cap_top_band_query,
    ],
)
def test_large_tables_are_dealt_to_more_tasks_with_the_same_rows(spark, folder, monkeypatch, query):
    small = query(spark, folder)
    monkeypatch.setattr(market, "ROWS_PER_TASK", 2)
    large = query(spark, folder)
    assert "REPARTITION_BY_NUM" not in small._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(DUID" in (plan := large._jdf.queryExecution().executedPlan().toString()) and ", 96), REPARTITION_BY_NUM" in plan
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))


def test_forecast_files_are_merged_in_batches_and_only_once(spark):
    # Made-up forecasts of one unit; file c lets the first interval lose its choice, as its best priority is no longer the latest.
    rows = spark.sql(
        """SELECT * FROM VALUES
        ('W1', timestamp_ntz'2024-03-15 00:05:00', 'A', 1D, 2, '2024/03/14 01:00:00', 'a'),
        ('W1', timestamp_ntz'2024-03-15 00:10:00', 'A', 2D, 1, '2024/03/14 01:00:00', 'a'),
        ('W1', timestamp_ntz'2024-03-15 00:10:00', 'A', 3D, 2, '2024/03/14 02:00:00', 'b'),
        ('W1', timestamp_ntz'2024-03-15 00:05:00', 'A', 4D, 1, '2024/03/14 03:00:00', 'c')
        AS t(DUID, timestamp, ORIGIN, FORECAST_POE50, FORECAST_PRIORITY, OFFERDATETIME, FILE_NAME)"""
    )
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "forecasts")
    chosen = lambda frame: sorted((r["timestamp"].minute, r["FORECAST_POE50"]) for r in frame.collect())
    assert chosen(upserts.merge_forecast_files(spark, table, rows.where("FILE_NAME < 'c'"))) == [(5, 1.0), (10, 3.0)]
    assert chosen(upserts.merge_forecast_files(spark, table, rows)) == [(10, 3.0)]
    assert chosen(upserts.merge_forecast_files(spark, table, rows)) == [(10, 3.0)]
    assert sorted(r[0] for r in spark.read.parquet(f"{table}/_files").collect()) == ["a", "b", "c"]


@pytest.fixture
def demand(spark):
    """A made-up demand table of two source files, each spread over four data files."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "W1", "R1", "Wind - Wind")], "line_no bigint, DUID string, REGIONID string, FuelType string").write.parquet(f"{path}/unit_map")
    rows = spark.range(400).selectExpr(
        "'R1' AS REGIONID", "'2025/06/02 00:30:00' AS INTERVAL_DATETIME", "CAST(id AS DOUBLE) AS OPERATIONAL_DEMAND", "IF(id % 2 = 0, 'a', 'b') AS FILE_NAME"
    )
    rows.repartition(4).write.parquet(f"{path}/operational_demand")
    return path


def test_filter_job_writes_a_source_file_at_once_however_it_is_spread(spark, demand):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert sorted((r["FILE_NAME"], r["rows_written"]) for r in filter_job.run_filtering(spark, demand, out).collect()) == [("a", 200), ("b", 200)]
    for name in ("a", "b"):
        assert len([f for f in os.listdir(f"{out}/operational_demand/FILE_NAME={name}") if f.endswith(".parquet")]) == 1


def test_large_source_files_are_stored_by_several_tasks_with_the_same_rows(spark, demand, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 400 // (4 * spark.sparkContext.defaultParallelism) or 1)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert sorted((r["rows"], r["files"]) for r in day_store.store_market_days(spark, demand, out).collect()) == [(400, 2)]
    stored = day_store.DayStore(spark, out).stored("operational_demand")
    assert sorted(r[0] for r in stored.select("OPERATIONAL_DEMAND").collect()) == [float(k) for k in range(400)]
    assert len([f for f in os.listdir(f"{out}/tables/operational_demand/date=2025-06-02/FILE_NAME=a") if f.endswith(".parquet")]) > 4
