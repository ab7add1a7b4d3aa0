"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from bidlake.plans import activity, bidstack, filter_job, filtered, ingest, seasonality
from bidlake.streaming import jobs as streaming

from tests.helpers import assert_same_rows, data_dir, duckdb_frame

QUERIES = {
    "load_unit_map": filtered.load_unit_map,
    "enrich_units": filtered.enrich_units_query,
    "filter_bid_day_offer": filtered.filter_bid_day_offer,
    "filter_bid_per_offer": filtered.filter_bid_per_offer,
    "filter_scada_demand": filtered.filter_scada_demand,
    "filter_intermittent_forecast": filtered.filter_intermittent_forecast,
    "filter_unit_solution": filtered.filter_unit_solution,
    "filter_constraint_solution": filtered.filter_constraint_solution,
    "filter_operational_demand": filtered.filter_operational_demand,
    "filter_rooftop_pv": filtered.filter_rooftop_pv,
    "filter_outage_detail": filtered.filter_outage_detail,
    "filter_dispatch_region": filtered.filter_dispatch_region,
    "best_forecast": bidstack.best_forecast_query,
    "best_forecast_strict": bidstack.best_forecast_strict_query,
    "effective_max_availability": bidstack.effective_max_availability,
    "cap_top_band": bidstack.cap_top_band_query,
    "cap_top_band_cascade": bidstack.cap_top_band_cascade_query,
    "band_mean_prices": bidstack.band_mean_prices_query,
    "band_price_history": bidstack.band_price_history,
    "bid_stack_day": bidstack.bid_stack_day,
    "clearing_point_day": bidstack.clearing_point_day,
    "bid_stack_snapshot": bidstack.bid_stack_snapshot,
    "clearing_point_snapshot": bidstack.clearing_point_snapshot,
    "clearing_price_history": bidstack.clearing_price_history,
    "price_setting_fuel": bidstack.price_setting_fuel,
    "supply_headroom": bidstack.supply_headroom,
    "marginal_price_vs_rrp": bidstack.marginal_price_vs_rrp,
    "daily_offer_price": seasonality.daily_offer_price,
    "availability_curve": seasonality.availability_curve,
    "rrp_curve": seasonality.rrp_curve,
    "renewable_generation_split": seasonality.renewable_generation_split,
    "operational_demand_bins": seasonality.operational_demand_bins,
    "residual_demand": seasonality.residual_demand,
    "trimmed_availability": seasonality.trimmed_availability,
    "tod_profile_availability": seasonality.tod_profile_availability,
    "tod_profile_rrp": seasonality.tod_profile_rrp,
    "tod_profile_renewables": seasonality.tod_profile_renewables,
    "tod_profile_demand": seasonality.tod_profile_demand,
    "tod_profile_residual": seasonality.tod_profile_residual,
    "daily_bid_metrics": seasonality.daily_bid_metrics,
    "rebid_activity": activity.rebid_activity,
    "forecast_error_by_unit": activity.forecast_error_by_unit,
    "outage_durations": activity.outage_durations,
    "binding_constraints_daily": activity.binding_constraints_daily,
    "generation_by_fuel_bins": activity.generation_by_fuel_bins,
    "approx_rrp_percentiles": activity.approx_rrp_percentiles,
    "approx_distinct_bidding_units": activity.approx_distinct_bidding_units,
    "latest_offer_per_interval": activity.latest_offer_per_interval,
    "filter_all_tables": filter_job.filter_all_tables,
    "filter_restart_after_stop": filter_job.filter_restart_after_stop,
    "quarantine_bad_rows": filter_job.quarantine_bad_rows,
    "available_archive_dates": ingest.available_archive_dates,
    "split_report_sections": ingest.split_report_sections,
    "parse_report_rows": ingest.parse_report_rows,
    "ingest_report_archives": ingest.ingest_report_archives,
    "ingest_restart_after_stop": ingest.ingest_restart_after_stop,
    "report_table_catalog": ingest.report_table_catalog,
    "stream_filter_available_now": streaming.stream_filter_available_now,
    "stream_operational_demand_bins": streaming.stream_operational_demand_bins,
    "stream_renewable_bins": streaming.stream_renewable_bins,
}

# The odd set holds nulls, repeated rows and repeated keys on top of the regular dirt.
SCALES = ["odd"]


def _sql(name, fn):
    import sys

    return getattr(sys.modules[fn.__module__], f"{name.upper()}_SQL")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, scale):
    fn = QUERIES[name]
    folder = data_dir(scale)
    expected = duckdb_frame(folder, _sql(name, fn))
    assert_same_rows(fn(spark, folder), expected)
