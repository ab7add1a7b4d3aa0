"""Job semantics: ledger retries and restarts, rerun without doubling, stream equals batch."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from bidlake.plans import filter_job, ingest
from bidlake.plans.activity import approx_distinct_bidding_units, approx_rrp_percentiles
from bidlake.plans.filtered import filter_bid_per_offer
from bidlake.plans.market import MarketData
from bidlake.streaming import jobs as streaming

from tests.helpers import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _raw_copy(spark, rows, schema, name):
    folder = _scratch()
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, name))
    return folder


def test_ledger_retries_empty_files_and_skips_done_ones(spark):
    # Made-up offers: file a is done before the run, b keeps no row (LOAD only), c keeps three rows.
    schema = "DUID string, BIDTYPE string, DIRECTION string, SETTLEMENTDATE string, FILE_NAME string"
    rows = [("U1", "ENERGY", "GEN", "2024/03/15 00:00:00", "a")] + [("U1", "ENERGY", "LOAD", "2024/03/15 00:00:00", "b")]
    rows += [("U1", "ENERGY", "GEN", "2024/03/15 00:00:00", "c")] * 3
    raw = _raw_copy(spark, rows, schema, "bid_day_offer")
    spark.createDataFrame([(1, "U1", "R1", "Wind - Wind")], "line_no bigint, DUID string, REGIONID string, FuelType string").write.parquet(
        os.path.join(raw, "unit_map")
    )
    out = _scratch()
    spark.createDataFrame([("a", 1)], "FILE_NAME string, rows_written bigint").write.parquet(
        os.path.join(out, "_ledger", "table_name=bid_day_offer")
    )
    ledger = filter_job.run_filtering(spark, raw, out, tables=["bid_day_offer"])
    assert sorted((r["FILE_NAME"], r["rows_written"]) for r in ledger.collect()) == [("a", 1), ("c", 3)]
    written = spark.read.parquet(os.path.join(out, "bid_day_offer"))
    assert sorted(r["FILE_NAME"] for r in written.select("FILE_NAME").distinct().collect()) == ["c"]
    again = filter_job.run_filtering(spark, raw, out, tables=["bid_day_offer"])
    assert again.count() == 2


def test_restart_rewrites_half_written_file(spark):
    folder = data_dir("sf0.001")
    out = _scratch()
    # The first run sees only one of the files.
    raw, rows = _scratch(), MarketData(spark, folder).raw("unit_solution")
    only = rows.agg(F.min("FILE_NAME")).first()[0]
    rows.where(F.col("FILE_NAME") == only).write.parquet(os.path.join(raw, "unit_solution.parquet"))
    MarketData(spark, folder).raw("unit_map").write.parquet(os.path.join(raw, "unit_map.parquet"))
    filter_job.run_filtering(spark, raw, out, tables=["unit_solution"])
    first = {r["FILE_NAME"] for r in filter_job.read_ledger(spark, out).collect()}
    all_files = {r[0] for r in MarketData(spark, folder).raw("unit_solution").select("FILE_NAME").distinct().collect()}
    pending = sorted(all_files - first)[0]
    # Simulate a stop part-way through writing `pending`: a partial copy of another partition sits in its folder.
    src = os.path.join(out, "unit_solution", f"FILE_NAME={sorted(first)[0]}")
    dst = os.path.join(out, "unit_solution", f"FILE_NAME={pending}")
    shutil.copytree(src, dst)
    ledger = filter_job.run_filtering(spark, folder, out, tables=["unit_solution"])
    counts = spark.read.parquet(os.path.join(out, "unit_solution")).groupBy("FILE_NAME").count()
    joined = ledger.join(counts, "FILE_NAME")
    assert joined.where(F.col("rows_written") != F.col("count")).count() == 0
    assert ledger.count() == len(all_files) and ledger.select("FILE_NAME").distinct().count() == len(all_files)
    expected = MarketData(spark, folder).raw("unit_solution").groupBy("FILE_NAME").count()
    assert counts.exceptAll(expected).count() == 0


def test_ingest_rerun_does_not_double(spark):
    folder = data_dir("sf0.001")
    lines = ingest.report_lines(spark, folder)
    out = _scratch()
    first = sorted(tuple(r) for r in ingest.ingest_archives(spark, lines, out).collect())
    second = sorted(tuple(r) for r in ingest.ingest_archives(spark, lines, out, rewrite=True).collect())
    assert first == second and len(first) > 0
    catalog = ingest.read_catalog(spark, out)
    assert catalog.count() == catalog.distinct().count()


def test_stream_equals_batch_filter(spark):
    folder = data_dir("sf0.001")
    base = _scratch()
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    streaming.stream_filter(spark, folder, "bid_per_offer", out, ckpt)
    streaming.stream_filter(spark, folder, "bid_per_offer", out, ckpt)
    streamed = spark.read.parquet(out).drop("FILE_NAME")
    batch = filter_bid_per_offer(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_approx_percentiles_within_rank_tolerance(spark):
    folder = data_dir("odd")
    approx = approx_rrp_percentiles(spark, folder).collect()
    rows = MarketData(spark, folder).filtered("dispatch_region").where(F.col("timestamp").isNotNull() & F.col("RRP").isNotNull())
    values = {}
    for r in rows.select("REGIONID", F.to_date("timestamp").alias("d"), "RRP").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    import math

    for r in approx:
        vs = sorted(values[(r["REGIONID"], r["date"])])
        n = len(vs)
        assert r["n"] == n
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert any(abs(k - exact) <= 0.01 * n + 1e-9 for k in ranks)


def test_approx_distinct_units_within_five_percent(spark):
    folder = data_dir("odd")
    got = approx_distinct_bidding_units(spark, folder)
    rows = MarketData(spark, folder).filtered("bid_per_offer").where(F.col("timestamp").isNotNull())
    exact = rows.groupBy("REGIONID", F.to_date("timestamp").alias("date")).agg(F.countDistinct("DUID").alias("exact"))
    joined = got.join(exact, [got["REGIONID"].eqNullSafe(exact["REGIONID"]), got["date"] == exact["date"]])
    assert joined.where(F.abs(F.col("units") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_command_line_filter_job(spark):
    from bidlake.__main__ import main

    out = _scratch()
    assert main(["filter", "--raw", data_dir("sf0.001"), "--out", out, "--tables", "dispatch_region,rooftop_pv"]) == 0
    ledger = filter_job.read_ledger(spark, out)
    assert {r["table_name"] for r in ledger.collect()} == {"dispatch_region", "rooftop_pv"}


def test_history_rerun_of_one_day_replaces_only_that_day(spark):
    from bidlake.plans.bidstack import clearing_price_history

    folder = data_dir("sf0.001")
    out = _scratch()
    full = sorted(tuple(r) for r in clearing_price_history(spark, folder, out=out).collect())
    days = sorted({r[1].date() for r in full})
    again = sorted(tuple(r) for r in clearing_price_history(spark, folder, out=out, days=[days[0]]).collect())
    assert again == full


def test_forecast_merges_equal_one_batch_choice(spark):
    from bidlake.operators.forecast import best_forecast
    from bidlake.plans import upserts

    md = MarketData(spark, data_dir("odd"))
    rows = md.filtered("intermittent_forecast", keep=("FILE_NAME",))
    table = _scratch()
    files = sorted(r[0] for r in rows.select("FILE_NAME").distinct().collect())
    for name in reversed(files):
        merged = upserts.upsert_forecasts(spark, table, rows.where(F.col("FILE_NAME") == name).drop("FILE_NAME"))
    cols = ["DUID", "timestamp", "ORIGIN", "FORECAST_PRIORITY", "OFFERDATETIME", "FORECAST_POE50"]
    batch = best_forecast(rows.drop("FILE_NAME").where(F.col("timestamp").isNotNull())).select(*cols)
    got = merged.select(*cols)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
