"""Market power, price spikes, withdrawn bands and curtailment against plain Python that builds every stack anew."""

import datetime as dt
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlake.functions.timecols import parse_market_ts
from bidlake.plans.bidstack import effective_availability
from bidlake.plans.market import MarketData
from bidlake.plans.market_power import Curve, bid_backtest, pivotal_suppliers
from bidlake.plans.offers import renewable_curtailment
from bidlake.plans.spells import price_spike_events, with_start_time, withdrawn_bands
from tests.helpers import data_dir

BANDS = range(1, 11)
STEP = dt.timedelta(minutes=5)


def known(rows, name):
    return [row[name] for row in rows if row[name] is not None]


@pytest.fixture(scope="module")
def facts(spark):
    """Filtered rows of the odd data set, grouped as the analyses need them."""
    market = MarketData(spark, data_dir("odd"))
    out = {name: defaultdict(list) for name in ("offers", "prices", "output", "rrp")}
    offers = market.filtered("bid_per_offer", keep=("OFFERDATETIME",)).withColumn("offered", parse_market_ts("OFFERDATETIME")).where("offered <= timestamp")
    versions = defaultdict(lambda: defaultdict(list))
    for row in offers.collect():
        versions[row.DUID, row.timestamp][row.offered].append(row)
    volumes = lambda rows: {k: mean(known(rows, f"BANDAVAIL{k}") or [0.0]) for k in BANDS}
    out["offers"] = {key: (volumes(by_time[min(by_time)]), volumes(by_time[max(by_time)])) for key, by_time in versions.items()}
    out["latest"] = {key: max(by_time) for key, by_time in versions.items()}
    for row in market.filtered("bid_day_offer", keep=("PARTICIPANTID",)).where("timestamp is not null").collect():
        out["prices"][row.DUID, row.timestamp.date()].append(row)
    for row in market.filtered("unit_solution", keep=("INTERVENTION",)).where("INTERVENTION = 0 and timestamp is not null").collect():
        out["output"][row.DUID, row.timestamp].append(row)
    for row in market.filtered("dispatch_region", keep=("INTERVENTION",)).where("INTERVENTION = 0 and timestamp is not null and RRP is not null").collect():
        out["rrp"][row.REGIONID, row.timestamp].append(row.RRP)
    bound = market.filtered("constraint_solution", keep=("INTERVENTION", "SETTLEMENTDATE")).where("INTERVENTION = 0 and MARGINALVALUE <> 0")
    out["bound"] = bound.select("CONSTRAINTID", "DUID", parse_market_ts("SETTLEMENTDATE").alias("time")).collect()
    out["units"] = {row.DUID: row for row in market.unit_map.collect()}
    return out


def band_price(facts, unit, time):
    rows = facts["prices"].get((unit, time.date()), [])
    return {k: mean(known(rows, f"PRICEBAND{k}")) for k in BANDS if known(rows, f"PRICEBAND{k}")}


@pytest.fixture(scope="module")
def stacks(spark, facts):
    """Per (region, timestamp) with a clearing price: demand and the bands (unit, price, MW)."""
    market = MarketData(spark, data_dir("odd"))
    usable = defaultdict(list)
    # The usable maximum needs the rows of the latest offer only, found by its time.
    offers = effective_availability(market).select("DUID", "timestamp", "MAXAVAIL", "FORECAST_POE50").distinct()
    forecast = {(row.DUID, row.timestamp): row.FORECAST_POE50 for row in offers.collect()}
    rows = market.filtered("bid_per_offer", keep=("OFFERDATETIME",)).withColumn("offered", parse_market_ts("OFFERDATETIME")).where("offered <= timestamp")
    for row in rows.collect():
        key = row.DUID, row.timestamp
        if row.offered == facts["latest"][key] and row.MAXAVAIL is not None:
            usable[key].append(min(v for v in (row.MAXAVAIL, forecast[key]) if v is not None))
    demand, bands = defaultdict(float), defaultdict(list)
    region = lambda unit: facts["units"][unit].REGIONID if unit in facts["units"] else None
    for (unit, time), made in facts["output"].items():
        demand[region(unit), time] += mean(known(made, "TOTALCLEARED") or [0.0])
    for (unit, time), (_, last) in facts["offers"].items():
        left = max(min(usable[unit, time], default=float("inf")), 0)
        for k, price in band_price(facts, unit, time).items():
            mw = min(max(last[k], 0), left)
            left -= mw
            if mw > 0:
                bands[region(unit), time].append((unit, price, mw))
    return {key: (demand[key], own) for key, own in bands.items() if key[0] is not None and demand[key] > 0.0005 and clearing(own, demand[key]) is not None}


def clearing(bands, demand):
    offered = 0.0
    for _, price, mw in sorted(bands, key=lambda band: band[1]):
        offered += mw
        if offered >= demand - 0.0005:
            return price
    return None


def close(rows):
    return {key: tuple(pytest.approx(v, rel=1e-6, abs=1e-5) if isinstance(v, float) else v for v in values) for key, values in rows.items()}


def test_suppliers_equal_stacks_built_without_them(spark, facts, stacks):
    days = defaultdict(list)
    for (region, time), (demand, bands) in stacks.items():
        supplier = {unit: min(known(facts["prices"][unit, time.date()], "PARTICIPANTID"), default=None) for unit, _, _ in bands}
        for name in set(supplier.values()) - {None}:
            days[region, name, time.date()].append((clearing(bands, demand), clearing([band for band in bands if supplier[band[0]] != name], demand)))
    want = {}
    for key, cases in days.items():
        met = [case for case in cases if case[1] is not None]
        want[key] = (len(cases), len(cases) - len(met), *(float(mean(case[i] for case in met)) if met else None for i in (0, 1)))
    got = {tuple(row)[:3]: tuple(row)[3:] for row in pivotal_suppliers(spark, data_dir("odd")).collect()}
    assert want and got == close(want)


def test_backtest_equals_stacks_built_for_each_case(spark, facts, stacks):
    days = defaultdict(list)
    for (_, time), (demand, bands) in stacks.items():
        for unit in {band[0] for band in bands}:
            own, others = ([band for band in bands if (band[0] == unit) == mine] for mine in (True, False))
            volume = sum(mw for _, _, mw in own)
            cases = {0: (None, own)} | {k: (price, [(unit, price, volume)]) for k, price in band_price(facts, unit, time).items()}
            for k, (offered, changed) in cases.items():
                price = clearing(others + changed, demand)
                below = sum(mw for _, p, mw in changed if p < price)
                sold = round(max(below, demand - sum(mw for _, p, mw in others if p <= price)), 6)
                days[unit, time.date(), k].append((offered, sold, price))
    want = {key: (cases[0][0], len(cases), sum(c[1] for c in cases) / 12, sum(c[1] * c[2] for c in cases) / 12) for key, cases in days.items()}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in bid_backtest(spark, data_dir("odd")).collect()}
    assert want and got == close(want)


def test_price_without_an_owner_equals_a_curve_without_it():
    rng = np.random.default_rng(5)
    for _ in range(200):
        count = int(rng.integers(1, 12))
        owner, price, mw = rng.integers(0, 3, count), rng.integers(-3, 6, count).astype(float), rng.integers(1, 9, count).astype(float)
        owner = np.unique(owner, return_inverse=True)[1]
        wanted = rng.integers(1, 25, owner.max() + 1) - 0.5
        got = Curve(price, mw).price_without(owner, price, mw, wanted)
        assert got.tolist() == [float(Curve(price[owner != o], mw[owner != o]).price_of(wanted[o])) for o in range(len(wanted))]


def spells(times):
    """Lists of times that follow each other 5 minutes apart."""
    out = []
    for time in sorted(times):
        if out and time - out[-1][-1] <= STEP:
            out[-1].append(time)
        else:
            out.append([time])
    return out


def test_spike_events_equal_plain_python(spark, facts):
    high = {key: mean(prices) for key, prices in facts["rrp"].items() if mean(prices) >= 300}
    cheap = defaultdict(lambda: [0.0, 0.0])
    for (unit, time), ends in facts["offers"].items():
        region = facts["units"][unit].REGIONID if unit in facts["units"] else None
        for i, end in enumerate(ends):
            cheap[region, time][i] += sum(end[k] for k, price in band_price(facts, unit, time).items() if price < 300)
    want = {}
    for region in {key[0] for key in high}:
        for times in spells(time for own, time in high if own == region):
            prices = [high[region, time] for time in times]
            bound = {row.CONSTRAINTID for row in facts["bound"] if row.time in times}
            want[region, times[0]] = (times[-1], len(times), max(prices), float(mean(prices)), len(bound), *(float(mean(cheap[region, time][i] for time in times)) for i in (0, 1)))
    got = {tuple(row)[:2]: tuple(row)[2:] for row in price_spike_events(spark, data_dir("odd")).collect()}
    assert want and got == close(want)


def test_withdrawals_equal_plain_python(spark):
    rng, rows, last = np.random.default_rng(3), [], {}
    for day in range(1, 7):
        for unit in "AB":
            for step in range(12):
                if rng.random() < 0.9:
                    time = dt.datetime(2025, 6, day) + (step - 2) * STEP
                    own = [float(mw) for mw in rng.choice([0, 10, 40, 90], 10)]
                    last[unit, time] = [*own, sum(own)]
                    # An earlier offer and one made after the interval, neither of which counts.
                    for minutes, volumes in ((60, [500.0] * 10), (30, own), (-5, [0.0] * 10)):
                        rows.append((unit, "R1", time, f"{time - dt.timedelta(minutes=minutes):%Y/%m/%d %H:%M:%S}", *volumes))
    alike, less = defaultdict(list), defaultdict(dict)
    for (unit, time), volumes in last.items():
        alike[unit, time.time()].append(volumes)
    usual = {key: [float(median(column)) for column in zip(*rows)] for key, rows in alike.items()}
    for (unit, time), volumes in last.items():
        own = usual[unit, time.time()]
        for k in BANDS:
            if volumes[k - 1] < own[k - 1] / 2:
                less[unit, k][time] = (own[k - 1], volumes[k - 1], own[10], volumes[10])
    want = {}
    for key, at in less.items():
        for times in spells(at):
            want[(*key, times[0])] = (times[-1], len(times), *(float(mean(column)) for column in zip(*(at[time] for time in times))))
    fields = ", ".join(["DUID string, REGIONID string, timestamp timestamp_ntz, OFFERDATETIME string", *(f"BANDAVAIL{k} double" for k in BANDS)])
    got = {tuple(row)[:3]: tuple(row)[3:] for row in withdrawn_bands(spark.createDataFrame(rows, fields)).collect()}
    assert any(row[1] > 1 for row in want.values()) and got == close(want)


def test_curtailment_equals_plain_python(spark, facts):
    bound = {(row.DUID, row.time) for row in facts["bound"]}
    days = defaultdict(list)
    for (unit, time), rows in facts["output"].items():
        made, available, row = known(rows, "TOTALCLEARED"), known(rows, "AVAILABILITY"), rows[0]
        if row.FuelType in ("Solar - Solar", "Wind - Wind") and made and available:
            held, rrp = max(mean(available) - mean(made), 0), facts["rrp"].get((row.REGIONID, time))
            parts = (mean(available), held, held if rrp and mean(rrp) < 0 else 0, held if (unit, time) in bound else 0)
            days[unit, time.date(), row.REGIONID, row.FuelType].append(parts)
    want = {key: (len(rows), *(sum(column) / 12.0 for column in zip(*rows))) for key, rows in days.items()}
    got = {tuple(row)[:4]: tuple(row)[4:] for row in renewable_curtailment(spark, data_dir("odd")).collect()}
    assert want and got == close(want)


def test_spells_go_on_over_midnight_and_end_at_gaps(spark):
    times = [dt.datetime(2025, 6, 1, 23, 55), dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 2, 0, 5), dt.datetime(2025, 6, 2, 0, 15)]
    rows = spark.createDataFrame([(key, time) for key in "ab" for time in times[key == "b" :]], "k string, timestamp timestamp_ntz")
    got = with_start_time(rows, "k").groupBy("k", "start_time").agg(F.count("*").alias("n")).collect()
    assert {tuple(row) for row in got} == {("a", times[0], 3), ("a", times[3], 1), ("b", times[1], 2), ("b", times[3], 1)}
