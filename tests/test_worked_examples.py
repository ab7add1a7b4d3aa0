"""Analyses over a few rows whose results are worked out by hand."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from bidlake.functions.timecols import parse_market_ts
from bidlake.plans import ingest
from bidlake.plans.seasonality import tod_profile
from bidlake.sources.files import exists

MIDNIGHT, LATER = dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 2, 0, 5)


def _prices(spark, rows):
    return spark.createDataFrame(rows, "DUID string, timestamp timestamp_ntz, PRICEBAND1 double, PRICEBAND2 double, PRICEBAND3 double, PRICEBAND4 double")


def _offers(spark, rows):
    return spark.createDataFrame(rows, "DUID string, timestamp timestamp_ntz, BANDAVAIL1 double, BANDAVAIL2 double, BANDAVAIL3 double, BANDAVAIL4 double")


def test_time_of_day_profile_counts_values(spark):
    day = dt.timedelta(days=1)
    series = spark.createDataFrame([(LATER, 4.0), (LATER + day, 8.0), (LATER + 2 * day, None), (MIDNIGHT, None)], "ts timestamp_ntz, v double")
    assert sorted(map(tuple, tod_profile(series, "ts", "v").collect())) == [("00:00", None, 0), ("00:05", 6.0, 2)]


def test_times_with_second_60_are_unreadable_and_tabs_are_ignored(spark):
    rows = spark.createDataFrame([("2025/06/02 00:00:60",), ("\t2025/06/02 00:05:00 ",)], "t string")
    for parsed in (parse_market_ts("t"), parse_market_ts(F.col("t"))):
        assert [r[0] for r in rows.select(parsed).collect()] == [None, LATER]


def test_late_archive_of_a_finished_date_is_ingested(spark):
    def lines(archive):
        texts = ["I,BIDS,DAY,1,DUID,PRICE", "D,BIDS,DAY,1,A,5"]
        return [(archive, "a.CSV", i + 1, text) for i, text in enumerate(texts)]

    out = "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    assert not exists(spark, out)
    frame = lambda rows: spark.createDataFrame(rows, "ARCHIVE string, MEMBER string, LINE_NO long, LINE string")
    ingest.ingest_archives(spark, frame(lines("BIDS_20250602_1.zip")), out)
    both = lines("BIDS_20250602_1.zip") + lines("BIDS_20250602_2.zip")
    for _ in range(2):
        assert [r["archives"] for r in ingest.ingest_archives(spark, frame(both), out).collect()] == [2]
    table = os.path.join(out, "tables", ingest.read_catalog(spark, out).first()["table_name"])
    assert spark.read.parquet(table).count() == 2
