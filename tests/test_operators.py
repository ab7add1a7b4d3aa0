"""Operators on small hand-built rows, including null, tie and repeat cases."""

import datetime as dt

from pyspark.sql import functions as F

from bidlake.operators.cap import cap_top_band, cap_top_band_cascade
from bidlake.operators.enrich import enrich_units, load_unit_map
from bidlake.operators.forecast import best_forecast, effective_max
from bidlake.operators.stack import crossing, merit_order, parse_regions
from bidlake.sources.reports import parse_rows_long, split_sections

T0 = dt.datetime(2024, 3, 15, 12, 0)
FC_SCHEMA = "DUID string, timestamp timestamp_ntz, ORIGIN string, FORECAST_PRIORITY int, OFFERDATETIME string, FORECAST_POE50 double"


def _fc(spark, rows):
    return spark.createDataFrame([("U1", T0, *r) for r in rows], FC_SCHEMA)


def test_best_forecast_conjunction_and_nulls(spark):
    cases = [
        ([("A", 2, "10:00", 60.0), ("A", 1, "09:00", 50.0)], [60.0], [60.0]),
        ([("A", 2, "09:00", 60.0), ("A", 1, "10:00", 50.0)], [], []),
        ([("A", 2, "10:00", 60.0), ("A", None, "09:00", 50.0)], [60.0], []),
        ([("A", 2, "10:00", 60.0), ("B", 2, "10:00", 70.0)], [60.0], [60.0, 70.0]),
        ([("B", 2, "10:00", None), ("B", 2, "10:00", 5.0)], [5.0], [None, 5.0]),
    ]
    for rows, lenient, strict in cases:
        df = _fc(spark, rows)
        got = [r[0] for r in best_forecast(df).select("FORECAST_POE50").collect()]
        got_strict = sorted((r[0] for r in best_forecast(df, strict=True).select("FORECAST_POE50").collect()), key=lambda v: (v is not None, v))
        assert got == lenient, rows
        assert got_strict == sorted(strict, key=lambda v: (v is not None, v)), rows


def test_effective_max(spark):
    df = spark.createDataFrame([(70.0, 100.0), (120.0, 100.0), (None, 100.0), (70.0, None), (None, None)], "fc double, mx double")
    got = [r[0] for r in df.select(effective_max(F.col("fc"), F.col("mx"))).collect()]
    assert got == [70.0, 100.0, 100.0, None, None]


def _wide(spark, bands, eff, region="R1"):
    vals = list(bands) + [0.0] * (10 - len(bands))
    row = [region, "U1", T0, eff] + vals
    schema = "REGIONID string, DUID string, timestamp timestamp_ntz, effective_maxavail double, " + ", ".join(
        f"BANDAVAIL{k} double" for k in range(1, 11)
    )
    return spark.createDataFrame([row], schema)


def _capped(spark, bands, eff):
    out = cap_top_band(_wide(spark, bands, eff)).where(F.col("Band") <= len(bands)).orderBy("Band")
    return [r["MW"] for r in out.collect()]


def test_cap_top_band_truth_table(spark):
    assert _capped(spark, [40.0, 0.0, 60.0], 70.0) == [40.0, 0.0, 30.0]
    assert _capped(spark, [90.0, 0.0, 10.0], 70.0) == [90.0, 0.0, 0.0]
    assert _capped(spark, [40.0, 20.0], 60.0) == [40.0, 20.0]
    assert _capped(spark, [40.0, None, 60.0], 70.0) == [None, None, None]
    assert _capped(spark, [40.0, None, 60.0], 100.0) == [40.0, None, 60.0]
    assert _capped(spark, [40.0, 0.0, 60.0], None) == [40.0, 0.0, None]
    assert _capped(spark, [40.0, 20.0, None], None) == [None, None, None]
    assert _capped(spark, [0.0, 0.0], 10.0) == [0.0, 0.0]
    assert _capped(spark, [0.0, 0.0], -5.0) == [None, None]


def test_cap_cascade_empties_high_bands_first(spark):
    out = cap_top_band_cascade(_wide(spark, [40.0, 30.0, 60.0], 50.0)).where(F.col("Band") <= 3).orderBy("Band")
    assert [r["MW"] for r in out.collect()] == [40.0, 10.0, 0.0]
    full = cap_top_band_cascade(_wide(spark, [40.0, 30.0, 60.0], 50.0)).agg(F.sum("MW")).first()[0]
    assert full == 50.0


def test_stack_and_crossing(spark):
    blocks = spark.createDataFrame(
        [
            (T0, "Wind", -1000.0, 1, 30.0),
            (T0, "Coal", 20.0, 1, 100.0),
            (T0, "Coal", 20.0, 1, 60.0),
            (T0, "Gas", 20.0, 2, 50.0),
            (T0, "Gas", 300.0, 3, 40.0),
        ],
        "timestamp timestamp_ntz, FuelType string, Price double, Band int, MW double",
    )
    stack = merit_order(blocks).orderBy("CumVol")
    assert [(r["FuelType"], r["MW"], r["CumVol"]) for r in stack.collect()] == [
        ("Wind", 30.0, 30.0),
        ("Coal", 80.0, 110.0),
        ("Gas", 50.0, 160.0),
        ("Gas", 40.0, 200.0),
    ]
    expected = {0.0: -1000.0, 30.0: -1000.0, 31.0: 20.0, 150.0: 20.0, 161.0: 300.0, 500.0: None}
    for demand, price in expected.items():
        d = spark.createDataFrame([(T0, demand)], "timestamp timestamp_ntz, demand double")
        got = crossing(merit_order(blocks), d).first()
        assert got["marg_price"] == price, demand


def test_enrich_overwrites_known_units_only(spark):
    umap = load_unit_map(
        spark.createDataFrame(
            [(1, "U1", "VIC1", "Wind - Wind  "), (2, "U2", None, "Hydro"), (3, "U1", "NSW1", "Coal")],
            "line_no bigint, DUID string, REGIONID string, FuelType string",
        )
    )
    rows = spark.createDataFrame([(" U1 ", "NSW1"), ("U2", "NSW1"), ("U9", "NSW1")], "DUID string, REGIONID string")
    got = sorted(tuple(r) for r in enrich_units(rows, umap).collect())
    assert got == [("U1", "VIC1", "Wind - Wind"), ("U2", None, "Hydro"), ("U9", "NSW1", None)]
    no_unit = spark.createDataFrame([("x",)], "a string")
    assert enrich_units(no_unit, umap).columns == ["a"]


def test_regions_parameter():
    assert parse_regions("ALL") is None
    assert parse_regions("VIC1,NSW1, QLD1") == ["VIC1", "NSW1", "QLD1"]


REPORT = [
    "C,header comment",
    "I,OFFER,BIDDAYOFFER_D,2,SETTLEMENTDATE,DUID",
    'D,OFFER,BIDDAYOFFER_D,2,"2024/03/15 00:00:00",U1',
    "I,OFFER,,1,A",
    "D,OFFER,,1,x",
    "i,OFFER,BIDDAYOFFER_D,3,SETTLEMENTDATE,DUID,NEWCOL",
    'D,OFFER,BIDDAYOFFER_D,3,"2024/03/15 00:00:00",U2',
    "C,END OF REPORT,8",
]


def _lines(spark, members):
    rows = [("A_20240315.zip", m, i + 1, line) for m, lines in members.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "ARCHIVE string, MEMBER string, LINE_NO bigint, LINE string")


def test_section_names_and_counts(spark):
    lines = _lines(spark, {"m1.csv": REPORT, "m2.csv": ["I,ROOFTOP,ACTUAL,2,X", "D,ROOFTOP,ACTUAL,2,1"], "m3.csv": ["I,a-b,,1,X"], "m4.csv": ["D,x"]})
    got = {(r["MEMBER"], r["section_no"]): (r["table_name"], r["data_rows"], r["header"]) for r in split_sections(lines).collect()}
    assert got == {
        ("m1.csv", 1): ("BIDDAYOFFER_D", 1, "SETTLEMENTDATE,DUID"),
        ("m1.csv", 2): ("OFFER", 1, "A"),
        ("m1.csv", 3): ("BIDDAYOFFER_D_2", 1, "SETTLEMENTDATE,DUID,NEWCOL"),
        ("m2.csv", 1): ("ROOFTOP", 1, "X"),
        ("m3.csv", 1): ("A_B", 0, "X"),
    }


def test_parse_rows_ragged_and_quoted(spark):
    lines = _lines(spark, {"m1.csv": REPORT})
    got = {(r["LINE_NO"], r["column_name"]): r["value"] for r in parse_rows_long(lines).collect()}
    assert got[(3, "SETTLEMENTDATE")] == "2024/03/15 00:00:00"
    assert got[(7, "DUID")] == "U2"
    assert got[(7, "NEWCOL")] is None
    assert (8, "DUID") not in got


def test_clearing_label_rounds_half_to_even(spark):
    from bidlake.operators.stack import clearing_label, log_price

    df = spark.createDataFrame([(48.0, 546.5), (12.25, 547.5), (None, 10.0)], "p double, d double")
    got = [r[0] for r in df.select(clearing_label(F.col("p"), F.col("d"))).collect()]
    assert got == ["$48/MWh / 546 MW", "$12.2/MWh / 548 MW", "$/MWh / 10 MW"]
    logs = [r[0] for r in df.select(log_price(F.col("p") - 48.0)).collect()]
    assert logs == [None, None, None]


def test_pivot_fill_gives_every_value_a_column(spark):
    from bidlake.operators.reshape import pivot_fill

    rows = spark.createDataFrame([("b1", "Solar", 10.0), ("b1", "Wind", 5.0), ("b2", "Wind", 7.0)], "bin string, fuel string, mw double")
    got = {r["bin"]: (r["Solar"], r["Wind"], r["Coal"]) for r in pivot_fill(rows, ["bin"], "fuel", ["Solar", "Wind", "Coal"], "mw").collect()}
    assert got == {"b1": (10.0, 5.0, 0.0), "b2": (0.0, 7.0, 0.0)}


def test_lexicographic_forecast_choice(spark):
    df = _fc(spark, [("A", 2, "09:00", 60.0), ("A", 1, "10:00", 50.0)])
    assert [r[0] for r in best_forecast(df).select("FORECAST_POE50").collect()] == []
    assert [r[0] for r in best_forecast(df, mode="lexicographic").select("FORECAST_POE50").collect()] == [60.0]
