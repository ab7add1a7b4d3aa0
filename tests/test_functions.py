import datetime as dt

from pyspark.sql import functions as F

from bidlake.functions.timecols import dispatch_interval_ts, floor_minutes, parse_market_ts


def test_parse_market_ts_reads_valid_text_and_nulls_the_rest(spark):
    rows = [
        ("2024/03/15 00:05:00",),
        (" 2024/03/15 00:05:00",),
        ("2024/03/15 00:05:00 trailing",),
        ("2024/13/15 00:05:00",),
        ("2024/02/30 00:00:00",),
        ("2025-06-02T06:20",),
        ("",),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_market_ts("s")).collect()]
    ok = dt.datetime(2024, 3, 15, 0, 5)
    assert got == [ok, ok, ok, None, None, None, None, None]


def test_dispatch_interval_offsets(spark):
    df = spark.createDataFrame([(20240315001,), (20240315288,), (None,), (20241315001,)], "d bigint")
    unit = [r[0] for r in df.select(dispatch_interval_ts("d", 245)).collect()]
    constraint = [r[0] for r in df.select(dispatch_interval_ts("d", 0)).collect()]
    assert unit == [dt.datetime(2024, 3, 15, 4, 5), dt.datetime(2024, 3, 16, 4, 0), None, None]
    assert constraint[0] == dt.datetime(2024, 3, 15, 0, 0)


def test_floor_to_half_hour(spark):
    stamps = ["2024/03/15 00:05:00", "2024/03/15 00:29:59", "2024/03/15 00:30:00", "2024/03/15 23:55:00"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = [r[0] for r in df.select(floor_minutes(parse_market_ts("s"), 30)).collect()]
    assert [g.strftime("%H:%M") for g in got] == ["00:00", "00:00", "00:30", "23:30"]


def test_timestamps_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024/10/06 02:30:00",)], "s string")
    before = df.select(parse_market_ts("s").alias("t")).collect()[0][0]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(parse_market_ts("s").alias("t")).collect()[0][0]
        shifted = df.select(F.date_format(parse_market_ts("s"), "HH:mm")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after and shifted == "02:30"


def test_window_prefilter_keeps_every_row_of_the_window(spark):
    from bidlake.operators.rules import RULES, window_prefilter

    start, end = dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 3)
    # Made-up interval texts around the window edges, with padding and trailing text.
    texts = [
        "2025/06/02 00:00:00",
        "2025/06/02 23:59:59",
        "2025/06/02 23:59:59 trailing",
        " 2025/06/02 12:00:00",
        "  2025/06/02 12:00:00",
        "2025/06/03 00:00:00",
        "2025/06/01 23:59:59",
        "2025-06-02T12:00",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "INTERVAL_DATETIME string")
    rule = RULES["bid_per_offer"]
    ts = parse_market_ts("INTERVAL_DATETIME")
    rows = df.select(
        "INTERVAL_DATETIME", window_prefilter(rule, start, end).alias("pre"), ((ts >= start) & (ts < end)).alias("exact")
    ).collect()
    for r in rows:
        if r["exact"]:
            assert r["pre"], r
    assert sum(1 for r in rows if r["exact"]) == 5


def test_interval_prefilter_keeps_every_row_of_the_window(spark):
    from bidlake.operators.rules import RULES, window_prefilter

    start, end = dt.datetime(2025, 6, 2, 12, 0), dt.datetime(2025, 6, 2, 12, 5)
    numbers = [20250602001, 20250602096, 20250602097, 20250601999, 20250530999, 20250531672, 20250602288, 20250603001]
    df = spark.createDataFrame([(n,) for n in numbers], "DISPATCHINTERVAL bigint")
    rule = RULES["unit_solution"]
    ts = dispatch_interval_ts("DISPATCHINTERVAL", 245)
    rows = df.select(window_prefilter(rule, start, end).alias("pre"), ((ts >= start) & (ts < end)).alias("exact")).collect()
    assert all(r["pre"] for r in rows if r["exact"])
    assert sum(1 for r in rows if r["exact"]) == 2
