"""Filtered report tables as queries: one rule per raw table, plus the unit lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.operators.enrich import enrich_units
from bidlake.operators.rules import RULES, apply_rule
from bidlake.plans.market import MarketData
from bidlake.plans.sql_views import UNIT_MAP_CTE, with_views


def load_unit_map(spark: SparkSession, folder: str) -> DataFrame:
    """Clean one-row-per-unit lookup of region and fuel (first registration line wins)."""
    return MarketData(spark, folder).unit_map


def enrich_units_query(spark: SparkSession, folder: str) -> DataFrame:
    """Unit dispatch rows with region and fuel attached from the unit lookup."""
    md = MarketData(spark, folder)
    rows = md.raw("unit_solution").select("SETTLEMENTDATE", "DUID", "INTERVENTION", "TOTALCLEARED")
    return enrich_units(rows, md.unit_map)


def filter_rows(md: MarketData, rows: DataFrame, name: str) -> DataFrame:
    """Apply table rule `name` to rows given as a DataFrame (for report tables landed elsewhere)."""
    rule = RULES[name]
    if rule.enrich and "DUID" in rows.columns:
        return apply_rule(rows, rule, unit_map=md.unit_map)
    return apply_rule(rows, rule)


def _filtered(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return MarketData(spark, folder).filtered(name)

    query.__name__ = f"filter_{name}"
    query.__doc__ = f"Rule output of raw table {name}: filtered, enriched, typed and timestamped."
    return query


filter_bid_day_offer = _filtered("bid_day_offer")
filter_bid_per_offer = _filtered("bid_per_offer")
filter_scada_demand = _filtered("scada_demand")
filter_intermittent_forecast = _filtered("intermittent_forecast")
filter_unit_solution = _filtered("unit_solution")
filter_constraint_solution = _filtered("constraint_solution")
filter_operational_demand = _filtered("operational_demand")
filter_rooftop_pv = _filtered("rooftop_pv")
filter_outage_detail = _filtered("outage_detail")
filter_dispatch_region = _filtered("dispatch_region")
filter_intermittent_run = _filtered("intermittent_run")
filter_forecast_tracking = _filtered("forecast_tracking")


# Reference SQL (DuckDB, raw tables as views) stating what each query returns.

LOAD_UNIT_MAP_SQL = f"WITH {UNIT_MAP_CTE}\nSELECT DUID, REGIONID, FuelType FROM um"

ENRICH_UNITS_SQL = f"""WITH {UNIT_MAP_CTE}
SELECT t.SETTLEMENTDATE, trim(t.DUID) AS DUID, t.INTERVENTION, t.TOTALCLEARED,
       CASE WHEN um.DUID IS NOT NULL THEN um.REGIONID END AS REGIONID,
       CASE WHEN um.DUID IS NOT NULL THEN um.FuelType END AS FuelType
FROM unit_solution t LEFT JOIN um ON trim(t.DUID) = um.DUID"""

FILTER_BID_DAY_OFFER_SQL = with_views("bid_day_offer") + "SELECT * FROM f_bid_day_offer"
FILTER_BID_PER_OFFER_SQL = with_views("bid_per_offer") + "SELECT * FROM f_bid_per_offer"
FILTER_SCADA_DEMAND_SQL = with_views("scada_demand") + "SELECT * FROM f_scada_demand"
FILTER_INTERMITTENT_FORECAST_SQL = with_views("intermittent_forecast") + "SELECT * FROM f_intermittent_forecast"
FILTER_UNIT_SOLUTION_SQL = with_views("unit_solution") + "SELECT * FROM f_unit_solution"
FILTER_CONSTRAINT_SOLUTION_SQL = with_views("constraint_solution") + "SELECT * FROM f_constraint_solution"
FILTER_OPERATIONAL_DEMAND_SQL = with_views("operational_demand") + "SELECT * FROM f_operational_demand"
FILTER_ROOFTOP_PV_SQL = with_views("rooftop_pv") + "SELECT * FROM f_rooftop_pv"
FILTER_OUTAGE_DETAIL_SQL = with_views("outage_detail") + "SELECT * FROM f_outage_detail"
FILTER_DISPATCH_REGION_SQL = with_views("dispatch_region") + "SELECT * FROM f_dispatch_region"
