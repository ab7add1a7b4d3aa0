"""Physical plan properties that keep the jobs cheap at scale."""

import re

from bidlake.plans import bidstack, filtered

from tests.helpers import data_dir


def _plan(spark, build, large_sides: bool = False) -> str:
    """Static physical plan; `large_sides` plans as if no table were small enough to broadcast by size."""
    settings = {"spark.sql.adaptive.enabled": "false"}
    if large_sides:
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_filter_is_map_only_with_broadcast_lookup(spark):
    plan = _plan(spark, lambda: filtered.filter_bid_per_offer(spark, data_dir("sf0.001")))
    # The only shuffle is the small unit lookup's first-line-wins window; the offers never shuffle.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "BroadcastHashJoin" in plan


def test_cap_shares_the_forecast_join_exchange(spark):
    plan = _plan(spark, lambda: bidstack.cap_top_band_query(spark, data_dir("sf0.001")), large_sides=True)
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    unit_keyed = [k for k in keyed if k.startswith("DUID") and "timestamp" in k]
    # One exchange per join side (offers, forecasts); the forecast window and the cap window add none.
    assert len(unit_keyed) == 2, keyed


def test_day_window_reaches_the_scan(spark):
    plan = _plan(spark, lambda: bidstack.bid_stack_day(spark, data_dir("sf0.001")))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", plan))
    assert "INTERVAL_DATETIME" in pushed and "SETTLEMENTDATE" in pushed
