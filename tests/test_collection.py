"""Archives to filtered tables and clearing prices; archives, reports and offers are made up for these tests."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from bidlake.plans import bidstack, collection
from bidlake.plans.day_store import DayStore, store_market_days
from bidlake.sources.archives import unpack_archives
from tests.helpers import data_dir

UNITS = [("U1", "R1", "Wind - Wind"), ("U2", "R1", "Gas - OCGT"), ("U3", "R2", None)]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def zipped(members: dict) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as file:
        for name, content in members.items():
            file.writestr(name, content)
    return packed.getvalue()


def report(*sections: tuple[str, str, list[str]]) -> str:
    lines = ["C,made up"]
    for table, header, rows in sections:
        lines += [f"I,REP,{table},1,{header}", *(f"D,REP,{table},1,{row}" for row in rows)]
    return "\r\n".join([*lines, "C,END OF REPORT"])


def offers(day: int, unit: str, mw: int) -> tuple:
    return "BIDPEROFFER_D", "DUID,BIDTYPE,Direction,INTERVAL_DATETIME,MAXAVAIL,BANDAVAIL1,BANDAVAIL2", [f'{unit},ENERGY,GEN,"2025/06/0{day} 10:00:00",{mw},{mw},0', f'{unit},ENERGY,LOAD,"2025/06/0{day} 10:00:00",9,9,']


def prices(day: int, *units: str) -> tuple:
    return "BIDDAYOFFER_D", "Duid,BIDTYPE,DIRECTION,SETTLEMENTDATE,PRICEBAND1,PRICEBAND2", [f'{unit},ENERGY,GEN,"2025/06/0{day} 00:00:00",{10 * i + 10},unreadable' for i, unit in enumerate(units)]


def cleared(day: int, unit: str, mw: float) -> tuple:
    return "UNIT_SOLUTION", "DUID,DISPATCHINTERVAL,TOTALCLEARED", [f"{unit},2025060{day}072,{mw}"]


def archives() -> dict[str, bytes]:
    inner = zipped({"a.csv": report(prices(2, "U1", "U2"), offers(2, "U1", 50)), "BROKEN.zip": b"no zip"})
    return {
        "BIDS_20250602_1.zip": zipped({"INNER.zip": inner, "notes.txt": "x"}),
        "BIDS_20250602_2.zip": zipped({"b.CSV": report(offers(2, "U2", 30), ("OTHER", "A", ["1", "2"]))}),
        "BIDS_20250603_1.zip": zipped({"c.csv": report(prices(3, "U1", "U3"), offers(3, "U1", 7), offers(3, "U3", 8))}),
        "DISPATCH_20250602_1.zip": zipped({"d.csv": report(cleared(2, "U1", 60), cleared(3, "U1", 5))}),
        "EMPTY_20250602_1.zip": zipped({"readme.txt": "x"}),
        "CUT_20250602_1.zip": inner[:40],
        "NOTHING_20250602_1.zip": b"",
    }


def landed(spark, found: dict):
    return spark.createDataFrame([(name, bytearray(content)) for name, content in found.items()], "ARCHIVE string, CONTENT binary")


@pytest.fixture(scope="module")
def units(spark):
    return spark.createDataFrame(UNITS, "DUID string, REGIONID string, FuelType string")


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_every_archive_is_accounted_for(spark, units):
    out = scratch()
    account = collection.collect_archives(spark, landed(spark, archives()), units, out)
    assert rows(account) == sorted([
        ("BIDS_20250602_1.zip", "BIDDAYOFFER_D", 2, 2), ("BIDS_20250602_1.zip", "BIDPEROFFER_D", 2, 1),
        ("BIDS_20250602_2.zip", "BIDPEROFFER_D", 2, 1), ("BIDS_20250602_2.zip", "OTHER", 2, None),
        ("BIDS_20250603_1.zip", "BIDDAYOFFER_D", 2, 2), ("BIDS_20250603_1.zip", "BIDPEROFFER_D", 2, 1), ("BIDS_20250603_1.zip", "BIDPEROFFER_D_2", 2, None),
        ("DISPATCH_20250602_1.zip", "UNIT_SOLUTION", 1, 1), ("DISPATCH_20250602_1.zip", "UNIT_SOLUTION_2", 1, None),
        ("CUT_20250602_1.zip", None, 0, 0), ("EMPTY_20250602_1.zip", None, 0, 0), ("NOTHING_20250602_1.zip", None, 0, 0),
    ], key=str)
    record = collection.archive_record(spark, out).where("error is not null")
    assert rows(record.select("ARCHIVE", "MEMBER", "failed")) == sorted([("BIDS_20250602_1.zip", "INNER.zip/BROKEN.zip", False), ("CUT_20250602_1.zip", None, True), ("NOTHING_20250602_1.zip", None, True)], key=str)
    stored = DayStore(spark, out).stored("bid_day_offer")
    assert rows(stored.select("DUID", "REGIONID", "PRICEBAND1", "PRICEBAND2", "FILE_NAME", F.col("date").cast("string")))[0] == ("U1", "R1", 10.0, None, "BIDS_20250602_1.zip", "2025-06-02")


def test_late_and_mended_archives_give_the_result_of_one_run(spark, units):
    found, whole, parts = archives(), scratch(), scratch()
    mended = found | {"CUT_20250602_1.zip": zipped({"e.csv": report(cleared(2, "U2", 10), offers(3, "U2", 4))})}
    collection.collect_archives(spark, landed(spark, mended), units, whole)
    want = rows(collection.renew_clearing_history(spark, whole))
    at = lambda day: dt.datetime(2025, 6, day, 10)
    # June 2: 60 + 10 MW asked, the offers of 50 MW at 10 $ and 30 MW at 20 $ stand. June 3: 5 MW asked in R1.
    assert want == [("R1", at(2), 70.0, 20.0, 80.0), ("R1", at(3), None, None, 7.0)]

    names = list(found)
    for some in (names[3:], names[1:2], names[:1]):
        collection.collect_archives(spark, landed(spark, {name: found[name] for name in some}), units, parts)
        collection.renew_clearing_history(spark, parts)
    history = os.path.join(parts, "clearing_history")
    before = {day: os.listdir(os.path.join(history, f"date=2025-06-0{day}")) for day in (2,)}
    collection.collect_archives(spark, landed(spark, {names[2]: found[names[2]]}), units, parts)
    collection.renew_clearing_history(spark, parts)
    assert before[2] == os.listdir(os.path.join(history, "date=2025-06-02"))  # only June 3 was touched
    account = collection.collect_archives(spark, landed(spark, mended), units, parts)
    assert rows(collection.renew_clearing_history(spark, parts)) == want
    assert rows(account) == rows(collection.archive_account(spark, whole))


def test_members_with_a_password_are_reported(spark):
    content = bytearray(zipped({"a.csv": "I,R,T,1,A\nD,R,T,1,1"}))
    for mark, place in ((b"PK\x01\x02", 8), (b"PK\x03\x04", 6)):
        content[content.index(mark) + place] |= 1  # the flag of an encrypted member
    found = unpack_archives(landed(spark, {"SECRET_20250602.zip": bytes(content), "B.zip": zipped({"b.csv": "D,1"})})).where("LINE_NO is null")
    assert [(r.ARCHIVE, r.MEMBER) for r in found.where("error is not null").collect()] == [("SECRET_20250602.zip", "a.csv")]
    assert found.where("ARCHIVE = 'B.zip'").count() == 2


def test_analyses_of_a_store_equal_those_of_raw_tables(spark):
    raw, store = data_dir("odd"), scratch()
    held = rows(store_market_days(spark, raw, store))
    assert rows(store_market_days(spark, raw, store)) == held
    close = lambda df: [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows(df)]
    for query in (bidstack.clearing_point_day, bidstack.clearing_price_history):
        assert close(query(spark, store)) == close(query(spark, raw))
    plan = bidstack.clearing_point_day(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_a_store_takes_files_in_any_order_and_sets_broken_ones_apart(spark):
    raw, store, whole = scratch(), scratch(), scratch()
    spark.createDataFrame([(i, *unit) for i, unit in enumerate(UNITS)], "line_no long, DUID string, REGIONID string, FuelType string").write.parquet(f"{raw}/unit_map")
    row = lambda hour, name: ("U1", "LOCL", f"2025/06/02 {hour}:00:00", 1.0, name)
    fields = "DUID string, SCADA_TYPE string, RUN_DATETIME string, SCADA_VALUE double, FILE_NAME string"
    add = lambda *found: spark.createDataFrame(found, fields).coalesce(1).write.mode("append").parquet(f"{raw}/scada_demand")
    add(row(23, "late"), row(99, "late"), ("U1", "ELAV", "2025/06/02 01:00:00", 1.0, "no local rows"))
    with open(f"{raw}/scada_demand/broken.parquet", "wb") as file:
        file.write(b"no parquet")
    first = rows(store_market_days(spark, raw, store))
    assert first == [("scada_demand", None, 1, 1), ("scada_demand", dt.date(2025, 6, 2), 1, 1)] or first == [("scada_demand", dt.date(2025, 6, 2), 1, 1), ("scada_demand", None, 1, 1)]
    failed = spark.read.parquet(f"{store}/_failed/table_name=scada_demand")
    assert [os.path.basename(r.path) for r in failed.collect()] == ["broken.parquet"]
    add(row(10, "early"), row(10, "early"), row(11, "early"))
    add(row(12, "more"))
    good = scratch()
    spark.read.parquet(f"{raw}/unit_map").write.parquet(f"{good}/unit_map")
    spark.createDataFrame([row(23, "late"), row(99, "late"), row(10, "early"), row(10, "early"), row(11, "early"), row(12, "more")], fields).write.parquet(f"{good}/scada_demand")
    assert rows(store_market_days(spark, raw, store)) == rows(store_market_days(spark, good, whole))
