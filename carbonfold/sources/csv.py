"""Wide CSV downloads landed as files.

Fields are bound by header name, not by position, and read as text; typing is
left to the load, which knows the missing-value tokens. Doubled quotes inside
quoted fields are unescaped.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.schemas import EMISSIONS_LOOSE_TEXT, EMISSIONS_MEASURES, EMISSIONS_TEXT
from carbonfold.sources.csv_records import read_spanning_csv

FIELD_OPTIONS = {"escape": '"', "emptyValue": "", "mode": "FAILFAST"}


def file_layouts(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """The files below ``path``, in groups with equal header lines, each with whether fields hold line breaks.

    A line with an odd number of quotes begins or ends a quoted field that spans lines.
    """
    lines = spark.read.text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.when(F.col("file_block_start") == 0, F.struct("at", "value"))
    files = lines.groupBy("file_path").agg(
        F.min(first)["value"].alias("header"), F.max(quotes % 2 == 1).alias("broken")
    )
    groups = files.groupBy("header", "broken").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return sorted(([unquote(f) for f in row.files], row.broken) for row in groups.collect())


def read_wide_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read CSV files with a header; every field is text, missing columns come back NULL.

    Each file's columns are found by its own header, whatever their order. A
    large file is read by many tasks, also where fields hold line breaks. Only a
    file with such fields and a stray quote outside them is read from its top by one.

    An empty field reads as NULL, quoted or not.
    """
    parts = []
    for files, broken in file_layouts(spark, path):
        if broken:
            tables, files = read_spanning_csv(spark, files, FIELD_OPTIONS | {"multiLine": "true"})
            parts += [_fields(table, table.schema["row"].dataType.names, columns) for table in tables]
        if files:
            parts.append(_read_layout(spark, files, columns, broken))
    if not parts:
        return _read_layout(spark, path, columns, False)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _fields(table: DataFrame, present: list[str], columns: tuple[str, ...] | None) -> DataFrame:
    """The wanted columns of rows held as a struct, those that the file lacks as NULL."""
    if columns is None:
        return table.select("row.*")
    fields = [(F.col("row")[c] if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    return table.select(*fields, "source_file", "landed_at")


def _read_layout(
    spark: SparkSession, path: str | list[str], columns: tuple[str, ...] | None, multi_line: bool
) -> DataFrame:
    """Files with one header line between them."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .options(**FIELD_OPTIONS)
        .csv(path)
    )
    if columns is None:
        return raw
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c)
            for c in columns
        ],
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_emissions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed emissions CSV files in the landing layout (no line numbers)."""
    cols = EMISSIONS_TEXT + ("year",) + EMISSIONS_MEASURES + EMISSIONS_LOOSE_TEXT
    df = read_wide_csv(spark, path, cols)
    return df.select(
        "source_file", F.lit(None).cast("long").alias("line_no"), "landed_at", *cols
    )
