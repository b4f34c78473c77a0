"""Loads of the raw tables: the full-refresh emissions load and the incremental indicator load.

Emissions: every landed line is typed; a malformed typed field fails the
write, and because the write goes to a new version of the table the current
version stays in place. Indicators: the watermark (each code's latest year,
then the least of those) decides which years the load takes; landed response
pages are parsed, the newest record per code, year and indicator wins, and
the batch is widened to one row per code and year in a single aggregation
(equal to full outer joins of the five indicators). The batch is upserted
(default) or appended into the raw table.

Row counts of the emissions load are collected with ``DataFrame.observe`` on
the write itself, so counting costs no extra pass; the indicator load counts
from its records and batch, which it materializes once in the shared
checkpoint folder anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carbonfold.functions import are_numbers_or_missing, is_missing_token, is_number_text
from carbonfold.operators.filters import drop_missing_code, keep_iso3_codes
from carbonfold.plans import models
from carbonfold.schemas import (
    EMISSIONS_CHECKED_FIELDS,
    EMPTY_WATERMARK,
    INDICATOR_COLUMNS,
    NAME_INDICATOR,
    RAW_INDICATORS_SCHEMA,
)
from carbonfold.plans.panel import run_clock
from carbonfold.session import materialize, new_workspace, utc_date
from carbonfold.sinks.writers import align, append_table, current_version, publish_version, read_current, write_table
from carbonfold.sources.pages import invalid_bodies, page_coverage, page_quarantine, page_records, parse_pages
from carbonfold.sources.tables import read_indicators_landed, read_landing, read_pages


class LoadRefused(RuntimeError):
    """A load found input it must not write, and wrote nothing."""


@dataclass(frozen=True)
class LoadResult:
    table: DataFrame
    rows_read: int
    rows_kept: int
    rows_after: int | None
    version: str | None


# Emissions -----------------------------------------------------------------


def failing_fields() -> Column:
    """The checked fields of a landed line that are neither number text nor a missing token."""
    fields = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in EMISSIONS_CHECKED_FIELDS]
    )
    return F.filter(
        fields, lambda f: f["value"].isNotNull() & ~is_missing_token(f["value"]) & ~is_number_text(f["value"])
    )


def is_clean_line() -> Column:
    """True for a landed line without failing fields; cheaper than listing them."""
    return are_numbers_or_missing(*EMISSIONS_CHECKED_FIELDS)


def emissions_field_rejects(landing: DataFrame) -> DataFrame:
    """Every checked field of a landed line whose text is neither a number nor a missing token.

    Lines without an area code are checked too. Each line contributes only its
    failing fields: the candidates are filtered inside an array before the
    explode, so passing fields never become rows.
    """
    return (
        landing.select("source_file", "line_no", F.explode(failing_fields()).alias("_f"))
        .select("source_file", "line_no", F.col("_f.field").alias("field"), F.col("_f.value").alias("value"))
    )


def quarantine_field_rejects(landing: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the failing fields of the landing to a quarantine table, apart from the load."""
    write_table(emissions_field_rejects(landing), quarantine_path)
    return landing.sparkSession.read.parquet(quarantine_path)


@contextmanager
def refused_if_malformed() -> Iterator[None]:
    """Turn the failure of a write on a malformed field into a refused load."""
    try:
        yield
    except Exception as exc:
        if "USER_RAISED_EXCEPTION" in str(exc):
            raise LoadRefused(str(exc)) from exc
        raise


def load_emissions(
    spark: SparkSession, landing: DataFrame, table_root: str, run_ts: datetime
) -> LoadResult:
    """Replace the raw emissions table in full with the typed landing lines.

    A malformed typed field raises inside the write; the new version is then
    never made current, so the table keeps its previous contents.
    """
    read_obs, kept_obs = Observation("emissions_read"), Observation("emissions_kept")
    observed = landing.observe(read_obs, F.count(F.lit(1)).alias("n"))
    rows = models.emissions_rows(observed, run_ts).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    with refused_if_malformed():
        version = publish_version(spark, rows, table_root)
    table = read_current(spark, table_root)
    return LoadResult(table, read_obs.get["n"], kept_obs.get["n"], table.count(), version)


# Indicators ----------------------------------------------------------------


@dataclass(frozen=True)
class LoadWindow:
    """What the next incremental load takes."""

    watermark: int
    current_year: int

    @property
    def is_first_load(self) -> bool:
        return self.watermark == EMPTY_WATERMARK

    @property
    def up_to_date(self) -> bool:
        return self.watermark >= self.current_year - 1

    @property
    def from_year(self) -> int:
        return self.watermark + 1

    @property
    def to_year(self) -> int:
        return self.current_year

    @property
    def date_range(self) -> str:
        return f"{self.from_year}:{self.to_year}"


def watermark_frame(raw_indicators: DataFrame, current_year: int) -> DataFrame:
    """One row: the safe restart year and the range the next load takes.

    Each code's latest year, then the least of those; 1989 for an empty table.
    """
    per_code = raw_indicators.groupBy("country_code").agg(F.max("year").alias("_latest"))
    w = F.coalesce(F.min("_latest"), F.lit(EMPTY_WATERMARK)).cast("long")
    one = per_code.agg(w.alias("watermark"))
    cy = F.lit(current_year).cast("long")
    return one.select(
        "watermark",
        (F.col("watermark") == F.lit(EMPTY_WATERMARK)).alias("is_first_load"),
        (F.col("watermark") >= cy - 1).alias("up_to_date"),
        (F.col("watermark") + 1).alias("from_year"),
        cy.alias("to_year"),
        F.concat_ws(":", (F.col("watermark") + 1).cast("string"), cy.cast("string")).alias("date_range"),
    )


def load_window(raw_indicators: DataFrame, current_year: int) -> LoadWindow:
    """Compute the watermark (one small aggregate) before any page is read."""
    row = watermark_frame(raw_indicators, current_year).collect()[0]
    return LoadWindow(int(row["watermark"]), current_year)


def batch_records(pages: DataFrame, window: LoadWindow) -> DataFrame:
    """Kept records of the pages with a three-character code and a year in the load's range."""
    records = keep_iso3_codes(page_records(pages), "country_code")
    return records.where(F.col("year").between(F.lit(window.from_year), F.lit(window.to_year)))


def winning_records(records: DataFrame) -> DataFrame:
    """Per code, year and indicator column the record fetched last (then the larger value)."""
    best = records.groupBy("country_code", "year", "indicator_column").agg(
        F.max(F.struct("fetched_at", "value", "country_name")).alias("_w")
    )
    return best.select(
        "country_code",
        "year",
        "indicator_column",
        F.col("_w.value").alias("value"),
        F.col("_w.country_name").alias("country_name"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


def widen_batch(records: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per code and year with each indicator's winning value, in one aggregation.

    The country name comes from the winning renewable-energy record, NULL
    without one. Equal to full outer joins of the five indicators. Records of
    other indicators are left out.
    """
    record = F.struct("fetched_at", "value", "country_name")
    mapped = records.where(F.col("indicator_column").isNotNull())
    wide = mapped.groupBy("country_code", "year").agg(
        *[
            F.max(F.when(F.col("indicator_column") == F.lit(c), record)).alias(c)
            for c in INDICATOR_COLUMNS
        ]
    )
    return wide.select(
        "country_code",
        F.col(f"{NAME_INDICATOR}.country_name").alias("country_name"),
        "year",
        *[F.col(f"{c}.value").alias(c) for c in INDICATOR_COLUMNS],
        F.lit(run_ts).cast("timestamp").alias("_ingested_at"),
    )


def indicator_batch(pages: DataFrame, window: LoadWindow, run_ts: datetime) -> DataFrame:
    """The merged batch an incremental load writes; empty when the table is up to date."""
    if window.up_to_date:
        return align(pages.sparkSession.createDataFrame([], RAW_INDICATORS_SCHEMA), RAW_INDICATORS_SCHEMA)
    return align(widen_batch(batch_records(pages, window), run_ts), RAW_INDICATORS_SCHEMA)


def upsert_indicators(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per code and year: the batch row where the batch has the key, else the
    existing row with the latest load time. One aggregation, no join."""
    cols = [c for c in RAW_INDICATORS_SCHEMA.fieldNames() if c not in ("country_code", "year")]
    tagged = align(existing, RAW_INDICATORS_SCHEMA).withColumn("_prio", F.lit(0)).unionByName(
        align(batch, RAW_INDICATORS_SCHEMA).withColumn("_prio", F.lit(1))
    )
    best = tagged.groupBy("country_code", "year").agg(
        F.max(F.struct("_prio", "_ingested_at", *[c for c in cols if c != "_ingested_at"])).alias("_w")
    )
    return align(
        best.select("country_code", "year", *[F.col(f"_w.{c}").alias(c) for c in cols]),
        RAW_INDICATORS_SCHEMA,
    )


def append_indicators(existing: DataFrame, batch: DataFrame, first_load: bool) -> DataFrame:
    """The raw table after an append load: the batch alone on a first load, else both."""
    if first_load:
        return align(batch, RAW_INDICATORS_SCHEMA)
    return align(existing, RAW_INDICATORS_SCHEMA).unionByName(align(batch, RAW_INDICATORS_SCHEMA))


def refuse_invalid_pages(pages: DataFrame) -> None:
    """Raise when any status-200 page has a NULL or unparsable body."""
    bad = invalid_bodies(pages).agg(F.count("*").alias("n"), F.min("page_id").alias("first")).first()
    if bad["n"]:
        raise LoadRefused(
            f"{bad['n']} status-200 pages with invalid bodies, load refused; "
            f"the first is {bad['first']}, page_quarantine lists all"
        )


def _unique_keys(df: DataFrame) -> None:
    dup = df.groupBy("country_code", "year").count().where("count > 1").limit(1).count()
    if dup:
        raise LoadRefused("upserted indicator table has repeated (country_code, year) keys")


def load_indicators(
    spark: SparkSession,
    existing: DataFrame,
    pages: DataFrame,
    table_root: str,
    current_year: int,
    run_ts: datetime,
    mode: str = "upsert",
) -> LoadResult:
    """Incremental indicator load into a versioned raw table.

    The watermark is computed first: when the table is up to date, it is
    published unchanged and no page is read. Invalid status-200 bodies refuse
    the load. When no record survives, the table is published unchanged. ``mode`` is ``upsert`` (one
    row per code and year, new rows win, written as a new version of
    ``table_root``) or ``append`` (the batch files are added to the current
    version of ``table_root``, which holds ``existing``, so reloaded years
    repeat; a first load publishes a new version holding the batch alone).
    """
    if mode not in ("append", "upsert"):
        raise ValueError(f"unknown load mode {mode!r}")
    window = load_window(existing, current_year)
    if window.up_to_date:
        version = current_version(spark, table_root) if mode == "append" else None
        version = version or publish_version(spark, align(existing, RAW_INDICATORS_SCHEMA), table_root)
        table = read_current(spark, table_root)
        return LoadResult(table, 0, 0, table.count(), version)
    refuse_invalid_pages(pages)
    # Parse the pages once: the kept records are materialized in the shared
    # checkpoint folder, and both the counts and the batch read from there.
    records = materialize(page_records(pages))
    rows_read = records.count()
    in_range = keep_iso3_codes(records, "country_code").where(
        F.col("year").between(F.lit(window.from_year), F.lit(window.to_year))
    )
    batch = materialize(align(widen_batch(in_range, run_ts), RAW_INDICATORS_SCHEMA))
    rows_kept = batch.count()
    if mode == "append":
        # A first load replaces the table with a new version holding the batch;
        # later loads add the batch files to the current version.
        version = current_version(spark, table_root)
        if rows_kept and (window.is_first_load or version is None):
            version = publish_version(spark, align(batch, RAW_INDICATORS_SCHEMA), table_root)
        elif rows_kept:
            append_table(batch, f"{table_root}/{version}", RAW_INDICATORS_SCHEMA)
        table = read_current(spark, table_root) if version else align(existing, RAW_INDICATORS_SCHEMA)
        return LoadResult(table, rows_read, rows_kept, table.count(), version)
    after = upsert_indicators(existing, batch) if rows_kept else align(existing, RAW_INDICATORS_SCHEMA)
    check = _unique_keys if rows_kept else None
    version = publish_version(spark, after, table_root, check=check)
    table = read_current(spark, table_root)
    return LoadResult(table, rows_read, rows_kept, table.count(), version)


def replay_indicator_loads(
    spark: SparkSession, existing: DataFrame, pages: DataFrame, current_year: int
) -> DataFrame:
    """Replay each UTC day's landed fetches as that day's append load, in day order.

    A day whose pages include an invalid status-200 body is refused, as its
    load would be, and leaves the table as it was. Each day sees the rows
    appended on earlier days. The pages are parsed once: their kept records
    are materialized with the UTC day of their fetch, and the day summaries
    (refused or not, latest fetch) come from one small aggregate. The
    sequential part then only filters those records and carries the per-code
    latest years from day to day; each day's batch is written once below one
    folder, which a single scan reads back whatever the number of days.
    """
    day = utc_date("fetched_at")
    records = materialize(
        keep_iso3_codes(page_records(pages), "country_code").withColumn("_day", day)
    )
    summary = (
        parse_pages(pages)
        .groupBy(day.alias("day"))
        .agg(
            F.max(F.col("_invalid").cast("int")).alias("refused"),
            F.max(F.unix_micros("fetched_at")).alias("latest_us"),
        )
        .orderBy("day")
        .collect()
    )
    base: DataFrame | None = align(existing, RAW_INDICATORS_SCHEMA)
    latest = materialize(existing.groupBy("country_code").agg(F.max("year").alias("latest_year")))
    loads = new_workspace(spark, "replayed_loads")
    loaded = False
    for row in summary:
        w_row = latest.agg(F.min("latest_year").alias("w")).collect()[0]["w"]
        window = LoadWindow(int(w_row) if w_row is not None else EMPTY_WATERMARK, current_year)
        if window.up_to_date or row["refused"]:
            continue  # up to date, or that day's load was refused and wrote nothing
        stamp = datetime.fromtimestamp(row["latest_us"] / 1_000_000, tz=timezone.utc)
        day_records = records.where(
            (F.col("_day") == F.lit(row["day"]))
            & F.col("year").between(F.lit(window.from_year), F.lit(window.to_year))
        )
        # A first load replaces the table, so what was loaded before it is left behind.
        table = new_workspace(spark, "replayed_loads") if window.is_first_load else loads
        own = f"{table}/{row['day']}"
        align(widen_batch(day_records, stamp), RAW_INDICATORS_SCHEMA).write.parquet(own)
        batch = spark.read.schema(RAW_INDICATORS_SCHEMA).parquet(own)
        if batch.isEmpty():
            continue
        per_code = batch.groupBy("country_code").agg(F.max("year").alias("latest_year"))
        if window.is_first_load:
            base, loads = None, table
            latest = materialize(per_code)
        else:
            latest = materialize(
                latest.unionByName(per_code).groupBy("country_code").agg(F.max("latest_year").alias("latest_year"))
            )
        loaded = True
    parts = [] if base is None else [base]
    if loaded:
        parts.append(spark.read.schema(RAW_INDICATORS_SCHEMA).parquet(f"{loads}/*"))
    return reduce(DataFrame.unionByName, parts)


def emissions_load_counts(
    spark: SparkSession, landing: DataFrame, root: str, run_ts: datetime
) -> tuple[int, int, int | None]:
    """Rows read, kept and in the table after an emissions load; the last is None if it was refused."""
    try:
        done = load_emissions(spark, landing, root, run_ts)
    except LoadRefused:
        return landing.count(), drop_missing_code(landing, "iso_code").count(), None
    return done.rows_read, done.rows_kept, done.rows_after


def load_report_frame(
    spark: SparkSession, emissions: tuple[int, int, int | None], indicators: tuple[int, int, int | None]
) -> DataFrame:
    """Two rows of load counts; a refused load has no rows_after."""
    rows = [("emissions", *emissions), ("indicators", *indicators)]
    return spark.createDataFrame(rows, "load string, rows_read bigint, rows_kept bigint, rows_after bigint")


# Job entry points: (session, folder of input tables) -> resulting table. Tables a
# job writes go to a fresh folder under the session's shared checkpoint folder.


def load_emissions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-refresh load of the landed emissions lines; the table after the write."""
    clock = run_clock(spark, base_dir)
    root = f"{new_workspace(spark, 'load_emissions')}/raw_emissions"
    return load_emissions(spark, read_landing(spark, base_dir), root, clock.run_ts).table


def emissions_field_rejects_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing numeric fields of the landing, written to a quarantine table."""
    path = f"{new_workspace(spark, 'emissions_rejects')}/emissions_field_rejects"
    return quarantine_field_rejects(read_landing(spark, base_dir), path)


def indicator_watermark_table(spark: SparkSession, base_dir: str) -> DataFrame:
    clock = run_clock(spark, base_dir)
    return watermark_frame(read_indicators_landed(spark, base_dir), clock.current_year)


def indicator_page_records_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_records(read_pages(spark, base_dir))


def indicator_batch_table(spark: SparkSession, base_dir: str) -> DataFrame:
    clock = run_clock(spark, base_dir)
    window = load_window(read_indicators_landed(spark, base_dir), clock.current_year)
    return indicator_batch(read_pages(spark, base_dir), window, clock.run_ts)


def _indicator_load(spark: SparkSession, base_dir: str, mode: str) -> LoadResult:
    clock = run_clock(spark, base_dir)
    root = f"{new_workspace(spark, f'load_indicators_{mode}')}/raw_indicators"
    existing = read_indicators_landed(spark, base_dir)
    if mode == "append":
        # The raw table as earlier loads left it, copied into the working folder
        # so the append has a table to add to.
        publish_version(spark, align(existing, RAW_INDICATORS_SCHEMA), root)
        existing = read_current(spark, root)
    return load_indicators(
        spark,
        existing,
        read_pages(spark, base_dir),
        root,
        clock.current_year,
        clock.run_ts,
        mode,
    )


def load_indicators_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert load of the landed pages into the raw indicator table; the table after it."""
    return _indicator_load(spark, base_dir, "upsert").table


def append_indicators_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append load of the landed pages into the raw indicator table; the table after it."""
    return _indicator_load(spark, base_dir, "append").table


def page_coverage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_coverage(read_pages(spark, base_dir))


def page_quarantine_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_quarantine(read_pages(spark, base_dir))


def replay_indicator_loads_table(spark: SparkSession, base_dir: str) -> DataFrame:
    clock = run_clock(spark, base_dir)
    return replay_indicator_loads(
        spark, read_indicators_landed(spark, base_dir), read_pages(spark, base_dir), clock.current_year
    )


def load_report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, kept and in the table after the write, for both loads."""
    clock = run_clock(spark, base_dir)
    ws = new_workspace(spark, "load_report")
    emissions = emissions_load_counts(spark, read_landing(spark, base_dir), f"{ws}/raw_emissions", clock.run_ts)
    existing, pages = read_indicators_landed(spark, base_dir), read_pages(spark, base_dir)
    try:
        done = load_indicators(spark, existing, pages, f"{ws}/raw_indicators", clock.current_year, clock.run_ts)
        after = done.rows_after
        # A table that is up to date is left alone without a look at the pages.
        indicators = (done.rows_read or page_records(pages).count(), done.rows_kept, after)
    except LoadRefused:
        window = load_window(existing, clock.current_year)
        indicators = (page_records(pages).count(), indicator_batch(pages, window, clock.run_ts).count(), None)
    return load_report_frame(spark, emissions, indicators)
