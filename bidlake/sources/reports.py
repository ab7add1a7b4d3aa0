"""Multi-table report files: cut lines into sections, name them, parse data rows.

A report member (one CSV file of an archive) holds sections; each starts at a
header line `I,<report>,<table>,<version>,<col>,...` (or `i,`) and runs to the
next header or the end of the member. Data lines start with `D,`.

Finding each line's section is a segmented scan over line numbers. It is done
in fixed blocks of lines: a running maximum inside each block, plus a carry
of the last header of earlier blocks computed over the (few) block rows. No
window ever holds a whole member, so a member holding a large share of all
lines still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MEMBER = ("ARCHIVE", "MEMBER")
BLOCK_LINES = 1 << 16
# Split at commas outside double quotes.
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: comma separated, double quotes enclose fields and are removed."""
    return F.transform(F.split(line, CSV_SPLIT, -1), lambda f: F.regexp_replace(f, '"', ""))


def archive_date(archive: Column) -> Column:
    """First run of 8 digits in an archive name, as text; null when there is none."""
    return F.nullif(F.regexp_extract(archive, r"(\d{8})", 1), F.lit(""))


def dataset_name(archive: Column) -> Column:
    """Text of an archive name before its first '_' followed by 8 digits."""
    return F.regexp_extract(archive, r"^(.*?)_\d{8}", 1)


def _is_header(line: Column) -> Column:
    return line.startswith("I,") | line.startswith("i,")


def section_headers(lines: DataFrame) -> DataFrame:
    """One row per section: member, section_no, header_line_no, table_name, header, columns.

    Naming: a member with one header uses field 2, else field 3 (field 2 when
    field 3 is empty); characters outside [A-Za-z0-9_] become '_', then upper
    case; the n-th repeat of a name in a member (n >= 2) gets suffix _n.
    """
    heads = lines.where(_is_header(F.col("LINE"))).select(
        *MEMBER, F.col("LINE_NO").alias("header_line_no"), csv_fields(F.col("LINE")).alias("_f")
    )
    member = Window.partitionBy(*MEMBER)
    in_order = member.orderBy("header_line_no")
    f2 = F.coalesce(F.get(F.col("_f"), 1), F.lit(""))
    f3 = F.coalesce(F.get(F.col("_f"), 2), F.lit(""))
    raw_name = F.when(F.count(F.lit(1)).over(member) == 1, f2).otherwise(F.when(f3 != "", f3).otherwise(f2))
    named = heads.withColumn("_base", F.upper(F.regexp_replace(raw_name, r"[^A-Za-z0-9_]", "_"))).withColumn(
        "section_no", F.row_number().over(in_order)
    )
    repeat = F.row_number().over(Window.partitionBy(*MEMBER, "_base").orderBy("header_line_no"))
    cols = F.slice(F.col("_f"), 5, F.greatest(F.size("_f") - 4, F.lit(0)))
    # (name, position) of each header column, keeping only the last of a repeated name.
    positioned = F.transform(cols, lambda x, i: F.struct(x.alias("name"), i.alias("pos")))
    last_only = F.filter(positioned, lambda c: ~F.array_contains(F.slice(cols, c["pos"] + 2, F.size(cols) + 1), c["name"]))
    return named.select(
        *MEMBER,
        "section_no",
        "header_line_no",
        F.when(repeat == 1, F.col("_base")).otherwise(F.concat_ws("_", F.col("_base"), repeat.cast("string"))).alias(
            "table_name"
        ),
        F.array_join(cols, ",").alias("header"),
        cols.alias("columns"),
        last_only.alias("named_columns"),
    )


def assign_sections(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every line that belongs to a section, with its section's header_line_no.

    Lines before a member's first header belong to none and are dropped.
    Lines that already carry `header_line_no` (unpacked in order from
    archives) are used as they are.
    """
    if "header_line_no" in lines.columns:
        return lines.where(F.col("header_line_no").isNotNull())
    blk = F.floor(F.col("LINE_NO") / block_lines)
    marked = lines.withColumn("_blk", blk).withColumn("_hdr", F.when(_is_header(F.col("LINE")), F.col("LINE_NO")))
    in_block = Window.partitionBy(*MEMBER, "_blk").orderBy("LINE_NO").rowsBetween(Window.unboundedPreceding, 0)
    local = marked.withColumn("_local", F.max("_hdr").over(in_block))
    blocks = marked.groupBy(*MEMBER, "_blk").agg(F.max("_hdr").alias("_last"))
    earlier = Window.partitionBy(*MEMBER).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("_carry", F.max("_last").over(earlier)).select(*MEMBER, "_blk", "_carry")
    # One carry row per block of lines: the adaptive planner broadcasts it from its measured size.
    joined = local.join(carry, [*MEMBER, "_blk"], "left")
    start = F.coalesce(F.col("_local"), F.col("_carry"))
    return joined.withColumn("header_line_no", start).where(start.isNotNull()).drop("_blk", "_hdr", "_local", "_carry")


def split_sections(lines: DataFrame) -> DataFrame:
    """One row per section with its data line count (lines starting with 'D,')."""
    heads = section_headers(lines)
    data = (
        assign_sections(lines)
        .where(F.col("LINE").startswith("D,"))
        .groupBy(*MEMBER, "header_line_no")
        .agg(F.count(F.lit(1)).alias("data_rows"))
    )
    return heads.join(data, [*MEMBER, "header_line_no"], "left").select(
        *MEMBER,
        F.col("section_no").cast("int").alias("section_no"),
        "table_name",
        F.col("header_line_no").cast("bigint").alias("header_line_no"),
        "header",
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their section: member, LINE_NO, table_name, header, columns, fields."""
    heads = section_headers(lines).select(*MEMBER, "header_line_no", "table_name", "header", "named_columns")
    rows = assign_sections(lines).where(F.col("LINE").startswith("D,"))
    return rows.join(heads, [*MEMBER, "header_line_no"], "inner").select(
        *MEMBER, "LINE_NO", "table_name", "header", "named_columns", csv_fields(F.col("LINE")).alias("fields")
    )


def parse_rows_long(lines: DataFrame) -> DataFrame:
    """Every data field named by its header, one row per (line, column).

    Field k (k >= 5) of a data line is named by field k of the header; short
    lines give null values, extra fields are dropped; a name repeated in the
    header takes the last field of that name.
    """
    rows = data_lines(lines)
    named = rows.select(*MEMBER, "LINE_NO", "table_name", "fields", F.explode("named_columns").alias("_c"))
    return named.select(
        *MEMBER,
        F.col("LINE_NO").cast("bigint").alias("LINE_NO"),
        "table_name",
        F.col("_c.name").alias("column_name"),
        F.try_element_at(F.col("fields"), F.col("_c.pos") + 5).alias("value"),
    )
