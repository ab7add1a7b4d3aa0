"""Market-time column expressions.

All timestamps are TIMESTAMP_NTZ holding market time (UTC+10, no daylight
saving), so results never depend on the session time zone. Parsing never
throws: unreadable text becomes null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlake.functions.columns import WHITE_SPACE

# Text layout of every datetime in the market reports.
MARKET_TS_PATTERN = "^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"

# A trading day starts 4 h 5 min after midnight: period 1 ends at 04:05.
TRADING_DAY_OFFSET_MINUTES = 245
DISPATCH_MINUTES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def market_ts_sql(col_sql: str) -> str:
    """SQL text of `parse_market_ts` over the SQL expression `col_sql`."""
    s = f"substring(btrim({col_sql}, '{WHITE_SPACE}'), 1, 19)"
    return f"CASE WHEN {s} RLIKE '{MARKET_TS_PATTERN}' THEN try_cast(translate({s}, '/', '-') AS TIMESTAMP_NTZ) END"


def dispatch_interval_sql(col_sql: str, offset_minutes: int = TRADING_DAY_OFFSET_MINUTES) -> str:
    """SQL text of `dispatch_interval_ts` over the SQL expression `col_sql`."""
    s = f"CAST(CAST({col_sql} AS BIGINT) AS STRING)"
    day = f"try_make_timestamp_ntz(CAST(substr({s}, 1, 4) AS INT), CAST(substr({s}, 5, 2) AS INT), CAST(substr({s}, 7, 2) AS INT), 0, 0, 0)"
    minutes = f"({offset_minutes} + (CAST(substr({s}, 9, 3) AS INT) - 1) * {DISPATCH_MINUTES})"
    return f"CASE WHEN {s} RLIKE '^[0-9]{{11}}$' THEN timestampadd(MINUTE, {minutes}, {day}) END"


def parse_market_ts(c: Column | str) -> Column:
    """Read 'yyyy/MM/dd HH:mm:ss' market-time text as TIMESTAMP_NTZ.

    The text is trimmed and only its first 19 characters are read; anything
    that is not a valid calendar instant in that layout gives null.
    """
    if isinstance(c, str):
        return F.expr(market_ts_sql(quote(c)))
    s = F.substring(F.btrim(_col(c), F.lit(WHITE_SPACE)), 1, 19)
    return F.when(s.rlike(MARKET_TS_PATTERN), F.translate(s, "/", "-").try_cast("timestamp_ntz"))


def dispatch_interval_ts(c: Column | str, offset_minutes: int = TRADING_DAY_OFFSET_MINUTES) -> Column:
    """Turn a dispatch interval number YYYYMMDDPPP into the interval's end time.

    Digits 1-8 are the trading date and digits 9-11 the 5-minute period p; the
    result is date 00:00 + offset + (p - 1) x 5 min. Unit results use the
    trading-day offset of 4 h 5 min, constraint results use none.
    """
    if isinstance(c, str):
        return F.expr(dispatch_interval_sql(quote(c), offset_minutes))
    s = _col(c).cast("bigint").cast("string")
    day = F.try_make_timestamp_ntz(
        s.substr(1, 4).cast("int"), s.substr(5, 2).cast("int"), s.substr(7, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    minutes = F.lit(offset_minutes) + (s.substr(9, 3).cast("int") - 1) * DISPATCH_MINUTES
    return F.when(s.rlike(r"^\d{11}$"), F.timestamp_add("MINUTE", minutes, day))


def floor_minutes(c: Column | str, minutes: int) -> Column:
    """Floor a TIMESTAMP_NTZ to a multiple of `minutes` within its day."""
    if isinstance(c, str):
        q = quote(c)
        return F.expr(f"timestampadd(SECOND, -(((hour({q}) * 60 + minute({q})) % {minutes}) * 60 + second({q})), {q})")
    ts = _col(c)
    into_bin = (F.hour(ts) * 60 + F.minute(ts)) % minutes * 60 + F.second(ts)
    return F.timestamp_add("SECOND", -into_bin, ts)


def market_date(c: Column | str) -> Column:
    """Calendar date of a market-time timestamp."""
    return F.to_date(_col(c))


def day_start(c: Column | str) -> Column:
    """Midnight (market time) of the day holding the timestamp, as TIMESTAMP_NTZ."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def time_of_day_minutes(c: Column | str) -> Column:
    """Minutes since midnight of a timestamp."""
    ts = _col(c)
    return F.hour(ts) * 60 + F.minute(ts)


def time_of_day_label(c: Column | str) -> Column:
    """'HH:mm' label of a timestamp's time of day."""
    return F.date_format(_col(c), "HH:mm")
