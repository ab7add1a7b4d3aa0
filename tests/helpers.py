"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of one test data set; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run `sql` with every Parquet table of `folder` registered as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_temporal(s: pd.Series) -> bool:
    if pd.api.types.is_datetime64_any_dtype(s):
        return True
    sample = s.dropna()
    return len(sample) > 0 and isinstance(sample.iloc[0], (dt.date, dt.datetime, pd.Timestamp))


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    """Column-wise comparable form: numbers as float (NaN = null), dates and times as naive datetimes."""
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s) or (s.dtype == object and len(s.dropna()) > 0 and isinstance(s.dropna().iloc[0], (bool, np.bool_))):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v)).astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype(float)
        elif _is_temporal(s):
            t = pd.to_datetime(s)
            if getattr(t.dt, "tz", None) is not None:
                t = t.dt.tz_localize(None)
            out[c] = t.astype("datetime64[ns]")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _sort_keys(df: pd.DataFrame) -> pd.DataFrame:
    """Sortable stand-ins: floats rounded (nulls last), everything else as text."""
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.round(4).fillna(np.inf)
        elif pd.api.types.is_datetime64_any_dtype(s):
            keys[c] = s.fillna(pd.Timestamp.max)
        else:
            keys[c] = s.astype(str).where(s.notna(), "\uffff")
    return keys


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Spark rows equal the expected rows as a multiset, doubles within `tol` (relative)."""
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns), list(expected.columns))
    assert len(got_pd) == len(expected), f"row count {len(got_pd)} != {len(expected)}"
    got, exp = _canon(got_pd), _canon(expected)
    got = got.iloc[_sort_keys(got).sort_values(list(got.columns), kind="mergesort").index].reset_index(drop=True)
    exp = exp.iloc[_sort_keys(exp).sort_values(list(exp.columns), kind="mergesort").index].reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=tol, atol=1e-6, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(a) and pd.api.types.is_datetime64_any_dtype(b):
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        else:
            a_obj, b_obj = a.astype(object).where(a.notna(), None), b.astype(object).where(b.notna(), None)
            ok = ((a_obj == b_obj) | (a_obj.isna() & b_obj.isna())).to_numpy()
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} differs at sorted row {i}: {got.iloc[i].to_dict()} != {exp.iloc[i].to_dict()}")
