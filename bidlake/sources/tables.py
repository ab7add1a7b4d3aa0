"""Locating and reading raw report tables stored as Parquet.

A dataset folder holds one Parquet dataset per raw table, either as
`<folder>/<table>.parquet` (a file or folder) or as `<folder>/<table>/`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidlake.sources.files import exists

# Raw table name -> market report table it holds.
RAW_TABLES = {
    "bid_day_offer": "BIDDAYOFFER_D",
    "bid_per_offer": "BIDPEROFFER_D",
    "scada_demand": "DEMAND",
    "intermittent_forecast": "INTERMITTENT_DS_PRED",
    "unit_solution": "UNIT_SOLUTION",
    "constraint_solution": "CONSTRAINT",
    "operational_demand": "OPERATIONAL_DEMAND",
    "rooftop_pv": "ROOFTOP",
    "outage_detail": "OUTAGEDETAIL",
    "dispatch_region": "DREGION",
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of raw table `name` inside a dataset folder."""
    own = os.path.join(folder, name)
    return own if exists(spark, own) else f"{own}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily open raw table `name` of a dataset folder."""
    return spark.read.parquet(table_path(spark, folder, name))
