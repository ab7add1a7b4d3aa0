"""Band-column discovery and numeric cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_columns(df: DataFrame, stem: str) -> list[tuple[str, int]]:
    """Columns named `<stem>k` or `<stem>_k` (any case), with band number k, in band order."""
    pattern = re.compile(rf"^{re.escape(stem)}_?(\d+)$", re.IGNORECASE)
    found = []
    for name in df.columns:
        m = pattern.match(name)
        if m:
            found.append((name, int(m.group(1))))
    return sorted(found, key=lambda nk: nk[1])


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as missing, like null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_double(c: Column | str) -> Column:
    """Cast to double without failing on bad text, with NaN turned to null."""
    col = F.col(c) if isinstance(c, str) else c
    return nan_to_null(col.try_cast("double"))


# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trimmed(column: str) -> Column:
    """A text column without white space around it."""
    return F.btrim(F.col(column), F.lit(WHITE_SPACE))
