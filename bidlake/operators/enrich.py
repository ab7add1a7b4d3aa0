"""Unit registration lookup: load it and attach region and fuel to unit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.functions.columns import trimmed

UNIT_KEY = "DUID"
UNIT_ATTRIBUTES = ("REGIONID", "FuelType")


def load_unit_map(raw: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per trimmed DUID with REGIONID and FuelType from its first line.

    White space around values is trimmed (inner white space and case are kept);
    the line with the smallest `order_col` wins even when its values are null.
    """
    lines = raw.select(
        trimmed("DUID").alias("DUID"),
        trimmed("REGIONID").alias("REGIONID"),
        trimmed("FuelType").alias("FuelType"),
        F.col(order_col).alias("_order"),
    ).where(F.col("DUID").isNotNull())
    first = Window.partitionBy("DUID").orderBy(F.col("_order").asc_nulls_last())
    return (
        lines.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select("DUID", "REGIONID", "FuelType")
    )


def load_unit_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """The unit lookup of `load_unit_map`, read from a CSV file with a header line.

    Columns are found by name. Lines keep their order in the file even where
    several tasks read it: by file, place of the part in it, and line there.
    Fields may hold commas, quotes and line breaks inside double quotes.
    """
    lines = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True, encoding="UTF-8")
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    return load_unit_map(lines.select("DUID", "REGIONID", "FuelType", place.alias("place")), "place")


def enrich_units(df: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Trim DUID and overwrite REGIONID / FuelType for units found in the map.

    Matched rows take the map's values, even null ones; unmatched rows keep
    their own values, or null when the table has no such columns. A table
    without DUID is returned unchanged.
    """
    if UNIT_KEY not in df.columns:
        return df
    lookup = unit_map.select(
        F.col("DUID").alias("_map_duid"),
        F.col("REGIONID").alias("_map_region"),
        F.col("FuelType").alias("_map_fuel"),
        F.lit(True).alias("_matched"),
    )
    base = df.withColumn(UNIT_KEY, trimmed(UNIT_KEY))
    joined = base.join(lookup, base[UNIT_KEY] == lookup["_map_duid"], "left")
    matched = F.col("_matched").isNotNull()
    out_cols = []
    for name in base.columns:
        if name == "REGIONID":
            out_cols.append(F.when(matched, F.col("_map_region")).otherwise(F.col("REGIONID")).alias("REGIONID"))
        elif name == "FuelType":
            out_cols.append(F.when(matched, F.col("_map_fuel")).otherwise(F.col("FuelType")).alias("FuelType"))
        else:
            out_cols.append(F.col(name))
    if "REGIONID" not in base.columns:
        out_cols.append(F.when(matched, F.col("_map_region")).alias("REGIONID"))
    if "FuelType" not in base.columns:
        out_cols.append(F.when(matched, F.col("_map_fuel")).alias("FuelType"))
    return joined.select(*out_cols)
