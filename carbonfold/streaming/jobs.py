"""Structured Streaming loads: landed files are processed as they arrive.

Each stream reads a landing folder with the file source and adds its rows to a
table with the streaming file sink. The checkpoint records which files each
micro-batch took, the sink which files it committed, and readers of the table
see committed files only. So a restart, also from a stop in the middle of a
write, neither loses nor repeats a landed file, and nothing is ever overwritten.
Results that depend on all pages together (the newest record per key, page
coverage) are computed over the table.

``availableNow`` processes everything landed so far and stops; a long-running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.plans import models
from carbonfold.plans.loads import LoadWindow, batch_records, upsert_indicators, widen_batch
from carbonfold.schemas import LANDING_SCHEMA, PAGES_SCHEMA, RAW_EMISSIONS_SCHEMA, RAW_INDICATORS_SCHEMA
from carbonfold.sinks.writers import align
from carbonfold.sources.pages import coverage_from_facts, invalid_bodies, page_facts, parse_pages


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream reads landed files, keeps its progress and writes its tables."""

    landing: str
    checkpoint: str
    output: str


def _landed(spark: SparkSession, paths: StreamPaths, schema, max_files: int | None) -> DataFrame:
    """New landed files as a stream; ``max_files`` bounds a micro-batch, None takes all that landed."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(paths.landing)


def _add_to_table(rows: DataFrame, paths: StreamPaths, name: str) -> None:
    """Append the rows of all files landed so far to the table ``name``, each file once."""
    query = (
        rows.writeStream.queryName(name)
        .format("parquet")
        .option("path", f"{paths.output}/{name}")
        .option("checkpointLocation", f"{paths.checkpoint}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_emissions_landing(
    spark: SparkSession, paths: StreamPaths, run_ts: datetime, max_files_per_batch: int | None = None
) -> None:
    """Type each landed emissions file into raw emissions rows as it arrives.

    A malformed typed field stops the stream, and nothing of its micro-batch
    enters the table; the batch is retried from the checkpoint on restart.
    """
    lines = _landed(spark, paths, LANDING_SCHEMA, max_files_per_batch)
    _add_to_table(models.emissions_rows(lines, run_ts), paths, "raw_emissions")


def streamed_raw_emissions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The raw emissions table the stream has built so far."""
    return spark.read.schema(RAW_EMISSIONS_SCHEMA).parquet(f"{paths.output}/raw_emissions")


def _refuse_invalid(pages: DataFrame) -> DataFrame:
    """``pages``, failing at a status-200 page that ``invalid_bodies`` would set aside."""
    checked = parse_pages(pages)
    message = F.format_string("page %s has status 200 and an invalid body", "page_id")
    body = F.when(F.col("_invalid"), F.raise_error(message)).otherwise(F.col("body"))
    return checked.withColumn("body", body).select(*pages.columns)


def stream_indicator_pages(
    spark: SparkSession, paths: StreamPaths, window: LoadWindow, max_files_per_batch: int | None = None
) -> None:
    """Keep the in-range records of landed indicator pages as they arrive.

    The load window is decided once, before the stream starts, and held.
    Status-200 pages whose body is not valid JSON are first added to the table
    ``quarantine``; such a page then stops the stream of records, and nothing of
    its micro-batch enters the table.
    """
    pages = _landed(spark, paths, PAGES_SCHEMA, max_files_per_batch)
    bad = invalid_bodies(pages).select("page_id", "fetch_id", "indicator", "page", "fetched_at", "landed_at")
    _add_to_table(bad, paths, "quarantine")
    _add_to_table(batch_records(_refuse_invalid(pages), window), paths, "records")


def streamed_indicator_table(
    spark: SparkSession, paths: StreamPaths, existing: DataFrame, window: LoadWindow, run_ts: datetime
) -> DataFrame:
    """The raw indicator table after upserting every record streamed so far.

    The newest fetched record per code, year and indicator wins over all
    batches together, so arrival order and batch boundaries do not matter.
    """
    if window.up_to_date:
        return align(existing, RAW_INDICATORS_SCHEMA)
    schema = (
        "page_id bigint, fetch_id bigint, indicator string, indicator_column string, fetched_at timestamp, "
        "country_code string, country_name string, year bigint, value double"
    )
    records = spark.read.schema(schema).parquet(f"{paths.output}/records")
    if records.isEmpty():
        return align(existing, RAW_INDICATORS_SCHEMA)
    return upsert_indicators(existing, widen_batch(records, run_ts))


def stream_page_facts(spark: SparkSession, paths: StreamPaths, max_files_per_batch: int | None = None) -> None:
    """Keep one fact row per landed page (usable, declared pages, records kept, ...)."""
    _add_to_table(page_facts(_landed(spark, paths, PAGES_SCHEMA, max_files_per_batch)), paths, "page_facts")


def streamed_page_coverage(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The per-fetch coverage report over every page streamed so far."""
    return coverage_from_facts(spark.read.parquet(f"{paths.output}/page_facts"))
