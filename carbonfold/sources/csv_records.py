"""CSV records that span several lines, put together by many tasks.

A line break ends a record unless it stands inside a quoted field, which is so
when an odd number of quotes comes before it. Each block of a file counts its own
quotes; a running sum over the blocks, one small row each, tells every block
whether it begins inside a field. A record that crosses blocks is joined last.
"""

from __future__ import annotations

import csv
import io
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonfold.session import materialize

FILE = ["file_path", "source_file", "landed_at"]


def _joined(*order: str) -> Column:
    """The group's texts in the given order, with the line breaks between them."""
    rows = F.array_sort(F.collect_list(F.struct(*order, "text")))
    return F.array_join(F.transform(rows, lambda row: row["text"]), "\n")


def spanning_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """Every record of the CSV files as ``text``, with its file, its ``block`` and its number ``record`` there.

    Lines end in LF or CRLF. The lines are saved first, because the same file may be
    cut into other blocks when it is read again. Empty lines between records are left out.
    """
    lines = materialize(
        spark.read.option("lineSep", "\n").text(files).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
            (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
        )
    )
    earlier_blocks = Window.partitionBy("file_path").orderBy("block")
    earlier_lines = Window.partitionBy("file_path", "block").orderBy("line")
    blocks = lines.groupBy("file_path", "block").agg(F.sum("quotes").alias("total"))
    opened = blocks.select("file_path", "block", (F.sum("total").over(earlier_blocks) - F.col("total")).alias("before"))
    quotes_before = F.col("before") + F.sum("quotes").over(earlier_lines) - F.col("quotes")
    marked = lines.join(opened, ["file_path", "block"]).withColumn("starts", (quotes_before % 2 == 0).cast("int"))
    numbered = marked.withColumn("record", F.sum("starts").over(earlier_lines))
    pieces = numbered.groupBy(*FILE, "block", "record").agg(_joined("line").alias("text"))

    # Record 0 of a block goes on from an earlier one: from the last record of the last block in which one starts.
    lasts = numbered.groupBy("file_path", "block").agg(F.max("record").alias("last"))
    own = F.when(F.col("last") > 0, F.struct(F.col("block").alias("block"), F.col("last").alias("record")))
    before = earlier_blocks.rowsBetween(Window.unboundedPreceding, -1)
    owners = lasts.select("file_path", "block", "last", F.last(own, ignorenulls=True).over(before).alias("owner"))
    placed = pieces.join(owners, ["file_path", "block"])
    at_border = (F.col("record") == 0) | (F.col("record") == F.col("last"))
    inner = placed.where(~at_border).select(*FILE, "block", "record", "text")
    starts_here = F.struct("block", "record")
    border = (
        placed.where(at_border)
        .withColumn("owner", F.when(F.col("record") == 0, F.col("owner")).otherwise(starts_here))
        .groupBy(*FILE, "owner")
        .agg(_joined("block", "record").alias("text"))
        .select(*FILE, "owner.block", "owner.record", "text")
    )
    whole = inner.unionByName(border).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    return whole.where(F.trim("text") != "")


def has_stray_quote(record: Column) -> Column:
    """Whether a quote stands anywhere but around a field or doubled inside one.

    Where none does, in any record of a file, the record limits are certain.
    """
    single = F.replace(record, F.lit('""'))
    return F.contains(F.regexp_replace(single, r'(^|,)"[^"]*"(?=,|\z)', "$1"), F.lit('"'))


def read_spanning_csv(
    spark: SparkSession, files: list[str], options: dict[str, str]
) -> tuple[list[DataFrame], list[str]]:
    """The rows of the files, one DataFrame per header, and the files whose record limits are uncertain.

    Each row holds the file's fields as text in the struct ``row``. Files with stray
    quotes aren't read here; only a reader that starts at their top can tell their records.
    """
    records = materialize(spanning_records(spark, files))
    heads = records.groupBy("file_path").agg(
        F.min(F.struct("block", "record", "text")).alias("head"),
        F.max(has_stray_quote(F.col("text"))).alias("uncertain"),
    )
    uncertain = [unquote(row.file_path) for row in heads.where("uncertain").select("file_path").collect()]
    certain = heads.where(~F.col("uncertain"))
    headers = sorted(row.header for row in certain.select(F.col("head.text").alias("header")).distinct().collect())
    body = records.join(certain, "file_path").where(F.struct("block", "record") > F.struct("head.block", "head.record"))
    tables = []
    for header in headers:
        names = [name.replace("`", "``") for name in next(csv.reader(io.StringIO(header, newline="")))]
        row = F.from_csv("text", ", ".join(f"`{name}` string" for name in names), options)
        mine = body.where(F.col("head.text") == header)
        tables.append(mine.select("source_file", "landed_at", row.alias("row")))
    return tables, uncertain
