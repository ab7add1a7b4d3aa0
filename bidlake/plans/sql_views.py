"""DuckDB SQL of the filtered tables, used to state what queries return.

Each query module keeps a `<QUERY>_SQL` constant beside its Spark code; those
constants start from the common table expressions built here over the raw
tables (registered as views under their own names). Tests run the SQL with
DuckDB over the same Parquet tables and compare it with the Spark result.
"""

from __future__ import annotations

TS_LAYOUT = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]"


def ts_sql(col: str) -> str:
    """Market-time text -> TIMESTAMP, null when unreadable."""
    s = f"substr(trim({col}), 1, 19)"
    return f"(CASE WHEN regexp_full_match({s}, '{TS_LAYOUT}') THEN try_strptime({s}, '%Y/%m/%d %H:%M:%S') END)"


def interval_ts_sql(col: str, offset_minutes: int) -> str:
    """Dispatch interval number YYYYMMDDPPP -> interval end TIMESTAMP."""
    s = f"CAST({col} AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{11}}') THEN try_strptime(substr({s}, 1, 8), '%Y%m%d')"
        f" + to_minutes({offset_minutes} + (CAST(substr({s}, 9, 3) AS INTEGER) - 1) * 5) END)"
    )


def nn(col: str) -> str:
    """NaN -> NULL (every NaN bit pattern: a value that is neither finite nor infinite)."""
    return f"(CASE WHEN isfinite({col}) OR isinf({col}) THEN {col} END)"


def bands_values(stem: str, alias: str = "") -> str:
    """VALUES list for a lateral unpivot of ten band columns into (Band, value)."""
    prefix = f"{alias}." if alias else ""
    return ", ".join(f"({k}, {prefix}{stem}{k})" for k in range(1, 11))


UNIT_MAP_CTE = """um AS (
  SELECT DUID, REGIONID, FuelType FROM (
    SELECT trim(DUID) AS DUID, trim(REGIONID) AS REGIONID, trim(FuelType) AS FuelType,
           row_number() OVER (PARTITION BY trim(DUID) ORDER BY line_no) AS rn
    FROM unit_map WHERE DUID IS NOT NULL) WHERE rn = 1)"""


def _enriched(select_cols: str, table: str, where: str = "") -> str:
    cond = f" WHERE {where}" if where else ""
    return (
        "SELECT CASE WHEN um.DUID IS NOT NULL THEN um.REGIONID END AS REGIONID, trim(t.DUID) AS DUID, "
        f"CASE WHEN um.DUID IS NOT NULL THEN um.FuelType END AS FuelType, {select_cols} "
        f"FROM {table} t LEFT JOIN um ON trim(t.DUID) = um.DUID{cond}"
    )


def _band_cols(stem: str) -> str:
    return ", ".join(f"{nn(f't.{stem}{k}')} AS {stem}{k}" for k in range(1, 11))


FILTERED = {
    "bid_day_offer": _enriched(
        f"t.SETTLEMENTDATE, {_band_cols('PRICEBAND')}, {ts_sql('t.SETTLEMENTDATE')} AS timestamp",
        "bid_day_offer",
        "t.BIDTYPE = 'ENERGY' AND t.DIRECTION = 'GEN'",
    ),
    "bid_per_offer": _enriched(
        f"t.INTERVAL_DATETIME, t.DIRECTION, {nn('t.MAXAVAIL')} AS MAXAVAIL, {nn('t.PASAAVAILABILITY')} AS PASAAVAILABILITY, "
        f"{nn('t.ENERGYLIMIT')} AS ENERGYLIMIT, {_band_cols('BANDAVAIL')}, {ts_sql('t.INTERVAL_DATETIME')} AS timestamp",
        "bid_per_offer",
        "t.BIDTYPE = 'ENERGY' AND t.DIRECTION = 'GEN'",
    ),
    "scada_demand": _enriched(
        f"t.RUN_DATETIME, {nn('t.SCADA_VALUE')} AS SCADA_VALUE, {ts_sql('t.RUN_DATETIME')} AS timestamp",
        "scada_demand",
        "t.SCADA_TYPE = 'LOCL'",
    ),
    "intermittent_forecast": _enriched(
        f"t.INTERVAL_DATETIME, t.ORIGIN, {nn('t.FORECAST_MEAN')} AS FORECAST_MEAN, {nn('t.FORECAST_POE50')} AS FORECAST_POE50, "
        f"CAST(t.FORECAST_PRIORITY AS INTEGER) AS FORECAST_PRIORITY, t.OFFERDATETIME, {ts_sql('t.INTERVAL_DATETIME')} AS timestamp",
        "intermittent_forecast",
    ),
    "unit_solution": _enriched(
        f"CAST(t.DISPATCHINTERVAL AS BIGINT) AS DISPATCHINTERVAL, {nn('t.AVAILABILITY')} AS AVAILABILITY, "
        f"{nn('t.TOTALCLEARED')} AS TOTALCLEARED, {interval_ts_sql('t.DISPATCHINTERVAL', 245)} AS timestamp",
        "unit_solution",
    ),
    "constraint_solution": _enriched(
        f"CAST(t.DISPATCHINTERVAL AS BIGINT) AS DISPATCHINTERVAL, t.CONSTRAINTID, {nn('t.RHS')} AS RHS, "
        f"{nn('t.MARGINALVALUE')} AS MARGINALVALUE, {nn('t.VIOLATIONDEGREE')} AS VIOLATIONDEGREE, {nn('t.LHS')} AS LHS, "
        f"{interval_ts_sql('t.DISPATCHINTERVAL', 0)} AS timestamp",
        "constraint_solution",
    ),
    "operational_demand": (
        f"SELECT REGIONID, INTERVAL_DATETIME, {nn('OPERATIONAL_DEMAND')} AS OPERATIONAL_DEMAND, "
        f"{ts_sql('INTERVAL_DATETIME')} AS timestamp FROM operational_demand"
    ),
    "rooftop_pv": (
        f"SELECT REGIONID, INTERVAL_DATETIME, {nn('POWERMEAN')} AS POWERMEAN, {nn('POWERPOE50')} AS POWERPOE50, "
        f"{ts_sql('INTERVAL_DATETIME')} AS timestamp FROM rooftop_pv"
    ),
    "outage_detail": (
        f"SELECT SUBSTATIONID, ACTUAL_STARTTIME, ACTUAL_ENDTIME, {ts_sql('ACTUAL_STARTTIME')} AS ACTUAL_START, "
        f"{ts_sql('ACTUAL_ENDTIME')} AS ACTUAL_END FROM outage_detail"
    ),
    "dispatch_region": (
        "SELECT SETTLEMENTDATE, REGIONID, "
        + ", ".join(
            f"{nn(c)} AS {c}"
            for c in (
                "RRP",
                "TOTALDEMAND",
                "DEMANDFORECAST",
                "DISPATCHABLEGENERATION",
                "DISPATCHABLELOAD",
                "NETINTERCHANGE",
                "AVAILABLEGENERATION",
                "INITIALSUPPLY",
            )
        )
        + f", {ts_sql('SETTLEMENTDATE')} AS timestamp FROM dispatch_region"
    ),
}

ENRICHED = {"bid_day_offer", "bid_per_offer", "scada_demand", "intermittent_forecast", "unit_solution", "constraint_solution"}


def with_views(*names: str, extra: tuple[str, ...] = ()) -> str:
    """WITH clause defining `um` (when needed), `f_<name>` for each filtered table, then `extra` CTEs."""
    ctes = []
    if any(n in ENRICHED for n in names):
        ctes.append(UNIT_MAP_CTE)
    ctes += [f"f_{n} AS ({FILTERED[n]})" for n in names]
    ctes += list(extra)
    return "WITH " + ",\n".join(ctes) + "\n"


# First covered market day, and the default region (alphabetically first).
FIRST_DAY_CTE = "p AS (SELECT CAST(min(timestamp) AS DATE) AS d, CAST(max(timestamp) AS DATE) AS e FROM f_bid_day_offer)"
FIRST_REGION_SQL = "(SELECT min(REGIONID) FROM dispatch_region)"

# Chosen forecast per (DUID, timestamp): top priority AND latest offer, one row.
BEST_FORECAST_CTE = """fc AS (
  SELECT * FROM (
    SELECT *, max(FORECAST_PRIORITY) OVER w AS _pm, max(OFFERDATETIME) OVER w AS _om
    FROM f_intermittent_forecast WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY DUID, timestamp))
  WHERE FORECAST_PRIORITY = _pm AND OFFERDATETIME = _om
  QUALIFY row_number() OVER (PARTITION BY DUID, timestamp ORDER BY ORIGIN ASC NULLS LAST, FORECAST_POE50 ASC NULLS LAST) = 1)"""


def effective_cte(where: str = "") -> str:
    """`eff`: availability rows (alias b) with FORECAST_POE50 and effective_maxavail (needs `p`, `fc`)."""
    cond = f" AND {where}" if where else ""
    return f"""eff AS (
  SELECT b.*, fc.FORECAST_POE50,
         CASE WHEN b.MAXAVAIL IS NULL THEN NULL WHEN fc.FORECAST_POE50 IS NULL THEN b.MAXAVAIL
              ELSE least(fc.FORECAST_POE50, b.MAXAVAIL) END AS effective_maxavail
  FROM f_bid_per_offer b CROSS JOIN p LEFT JOIN fc ON b.DUID = fc.DUID AND b.timestamp = fc.timestamp
  WHERE b.timestamp IS NOT NULL{cond})"""


# `capped`: top-band cap in long form (needs `eff`).
CAPPED_CTE = f"""lng AS (
  SELECT e.REGIONID, e.DUID, e.timestamp, e.effective_maxavail, u.Band, u.MW
  FROM eff e, (VALUES {bands_values('BANDAVAIL', 'e')}) u(Band, MW)),
grp AS (
  SELECT *, sum(coalesce(MW, 0)) OVER g AS _total, count(*) OVER g AS _n, count(MW) OVER g AS _nk,
         max(CASE WHEN MW > 0 THEN Band END) OVER g AS _mb
  FROM lng WINDOW g AS (PARTITION BY REGIONID, DUID, timestamp)),
capped AS (
  SELECT REGIONID, DUID, timestamp, CAST(Band AS INTEGER) AS Band,
         CASE WHEN _c IS NULL THEN NULL WHEN _c THEN greatest(MW - _over, 0) ELSE MW END AS MW
  FROM (SELECT *, _total - effective_maxavail AS _over,
               (_total - effective_maxavail > 0) AND (Band = CASE WHEN _nk < _n THEN NULL ELSE _mb END) AS _c
        FROM grp))"""


def stack_ctes(avail_where: str, price_where: str, unit_where: str, regional: bool = False) -> tuple[str, ...]:
    """CTEs `prices`, `fuel`, `stack` (with CumVol) and `demand` of a bid stack.

    Needs `um`, the four filtered views, `p` and `fc`. With `regional`, the
    stack is built per (REGIONID, timestamp) and prices per (REGIONID, DUID, date).
    """
    part = "REGIONID, timestamp" if regional else "timestamp"
    pkey = "REGIONID, DUID, CAST(timestamp AS DATE) AS date" if regional else "REGIONID, DUID"
    pjoin = "c.REGIONID = pr.REGIONID AND pr.date = CAST(c.timestamp AS DATE)" if regional else "c.REGIONID IS NOT DISTINCT FROM pr.REGIONID"
    sel = "c.REGIONID, c.timestamp" if regional else "c.timestamp"
    return (
        effective_cte(avail_where),
        CAPPED_CTE,
        f"""prices AS (
  SELECT {pkey}, CAST(u.Band AS INTEGER) AS Band, avg(u.Price) AS Price
  FROM f_bid_day_offer b, p, (VALUES {bands_values('PRICEBAND', 'b')}) u(Band, Price)
  WHERE b.timestamp IS NOT NULL AND {price_where} GROUP BY ALL)""",
        "fuel AS (SELECT DISTINCT DUID, FuelType FROM f_unit_solution)",
        f"""blocks AS (
  SELECT {sel}, f.FuelType, pr.Price, c.Band, c.MW
  FROM capped c JOIN prices pr ON {pjoin} AND c.DUID = pr.DUID AND c.Band = pr.Band
  LEFT JOIN fuel f ON c.DUID = f.DUID
  WHERE pr.Price IS NOT NULL AND c.MW IS NOT NULL)""",
        f"""stack AS (
  SELECT *, sum(MW) OVER (PARTITION BY {part} ORDER BY Price ASC, FuelType ASC NULLS LAST, Band ASC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumVol,
         row_number() OVER (PARTITION BY {part} ORDER BY Price ASC, FuelType ASC NULLS LAST, Band ASC) AS _rn
  FROM (SELECT {part}, FuelType, Price, Band, avg(MW) AS MW FROM blocks GROUP BY ALL))""",
        f"""demand AS (
  SELECT {part}, coalesce(sum(TOTALCLEARED), 0) AS demand FROM f_unit_solution, p
  WHERE timestamp IS NOT NULL AND {unit_where} GROUP BY ALL)""",
        f"""firsts AS (
  SELECT s.{part.replace(', ', ', s.')}, min(CASE WHEN s.CumVol >= d.demand THEN s._rn END) AS _frn, max(s.CumVol) AS stack_mw
  FROM stack s LEFT JOIN demand d ON {' AND '.join(f's.{k} = d.{k}' for k in part.split(', '))}
  GROUP BY ALL)""",
        f"""crossing AS (
  SELECT f.*, d.demand, s.Price AS marg_price, s.FuelType AS setter_fuel
  FROM firsts f
  LEFT JOIN demand d ON {' AND '.join(f'f.{k} = d.{k}' for k in part.split(', '))}
  LEFT JOIN stack s ON {' AND '.join(f'f.{k} = s.{k}' for k in part.split(', '))} AND s._rn = f._frn)""",
    )


STACK_VIEWS = ("bid_day_offer", "bid_per_offer", "intermittent_forecast", "unit_solution")


def day_sql(alias: str = "") -> str:
    """Half-open first covered market day [p.d, p.d + 1 day)."""
    a = f"{alias}." if alias else ""
    return f"{a}timestamp >= p.d AND {a}timestamp < p.d + INTERVAL 1 DAY"


def noon_sql(alias: str = "") -> str:
    """Noon of the first covered market day."""
    a = f"{alias}." if alias else ""
    return f"{a}timestamp = p.d + INTERVAL 12 HOUR"


def season_sql(alias: str = "") -> str:
    """Default report window: first region, [first day 00:00:00, last day 23:59:59]."""
    a = f"{alias}." if alias else ""
    return (
        f"{a}REGIONID = {FIRST_REGION_SQL} AND {a}timestamp >= p.d "
        f"AND {a}timestamp <= p.e + INTERVAL 1 DAY - INTERVAL 1 SECOND"
    )
