"""The panel as one object: raw inputs in, every layer as a lazy DataFrame.

``Panel.from_tables`` reads the landed emissions lines and the raw indicator
table under a base folder, each only when a layer needs it; each layer property
builds on the ones before it, so asking for ``fct_ranking`` plans the whole
chain from the scans of the typed tables. The
``*_table`` functions at the bottom are the job entry points, each taking a
session and the folder holding the input tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carbonfold.operators.joins import PANEL_KEY
from carbonfold.plans import models
from carbonfold.plans.landed import FileState, is_written, written_once
from carbonfold.schemas import LANDING_META
from carbonfold.session import latest_instant, materialize, new_workspace
from carbonfold.sinks.writers import clustered_table
from carbonfold.sources.tables import read_indicators_landed, read_landing, read_pages


@dataclass(frozen=True)
class Clock:
    """The times a run depends on: its stamp, the freshness reference and the current year.

    By default a run is stamped with the landing time of its newest input
    (``from_inputs``), so running the same inputs again reproduces every
    output exactly; pass ``Clock.at`` or ``Clock.now`` to stamp otherwise.
    """

    run_ts: datetime
    as_of: datetime
    current_year: int

    @staticmethod
    def now() -> Clock:
        ts = datetime.now(timezone.utc).replace(microsecond=0)
        return Clock(ts, ts, ts.year)

    @staticmethod
    def from_inputs(df: DataFrame, column: str = "landed_at") -> Clock:
        """Stamp with the greatest ``column`` of ``df`` (one aggregate); the clock if it is empty."""
        latest = latest_instant(df, column)
        if latest is None:
            return Clock.now()
        return Clock(latest, latest, latest.year)

    @staticmethod
    def at(run_ts: datetime, as_of: datetime | None = None, current_year: int | None = None) -> Clock:
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=timezone.utc)
        return Clock(run_ts, as_of or run_ts, current_year or run_ts.year)


def run_clock(spark: SparkSession, base_dir: str) -> Clock:
    """The clock of a daily run over ``base_dir``: the newest landing time of its inputs.

    Both landed inputs count, the emissions lines and the indicator pages; one
    small aggregate over their landing-time columns.
    """
    stamps = [read_landing(spark, base_dir).select("landed_at")]
    try:
        stamps.append(read_pages(spark, base_dir).select("landed_at"))
    except Exception as exc:  # a folder without landed pages stamps from the emissions alone
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    both = stamps[0]
    for s in stamps[1:]:
        both = both.unionByName(s)
    return Clock.from_inputs(both, "landed_at")


@dataclass
class Panel:
    """Lazy layers of the panel over one raw emissions frame and one raw indicator frame."""

    raw_emissions: DataFrame
    raw_indicators: DataFrame
    clock: Clock = field(default_factory=Clock.now)

    @staticmethod
    def from_tables(spark: SparkSession, base_dir: str, clock: Clock | None = None) -> Panel:
        """Layers over the landed emissions lines and raw indicators under ``base_dir``.

        Without a clock the run is stamped with the newest landing time.
        """
        return LandedPanel(spark, base_dir, clock)

    @staticmethod
    def from_staged(stg_emissions: DataFrame, stg_indicators: DataFrame, clock: Clock) -> Panel:
        """Layers over staged tables."""
        panel = Panel(stg_emissions, stg_indicators, clock)
        panel.__dict__.update(stg_emissions=stg_emissions, stg_indicators=stg_indicators)
        return panel

    def materialize_fact(self) -> Panel:
        """Materialize the fact once in the shared checkpoint folder for jobs that read it
        several times (trend, ranking and reports over both); returns the panel."""
        self.__dict__["fct_emissions"] = materialize(self.fct_emissions)
        return self

    @cached_property
    def stg_emissions(self) -> DataFrame:
        return models.stg_emissions(self.raw_emissions)

    @cached_property
    def stg_indicators(self) -> DataFrame:
        return models.stg_indicators(self.raw_indicators)

    @cached_property
    def country_profile(self) -> DataFrame:
        return models.country_profile(self.stg_emissions, self.stg_indicators)

    @cached_property
    def emissions_by_source(self) -> DataFrame:
        return models.emissions_by_source(self.stg_emissions)

    @cached_property
    def fct_emissions(self) -> DataFrame:
        return models.fct_emissions(self.country_profile, self.emissions_by_source, self.clock.run_ts)

    @cached_property
    def fct_trend(self) -> DataFrame:
        return models.fct_trend(self.fct_emissions)

    @cached_property
    def trend_rows(self) -> DataFrame:
        return models.trend_rows(self.fct_emissions)

    @cached_property
    def fct_ranking(self) -> DataFrame:
        return models.fct_ranking(self.fct_emissions, self.clock.run_ts)

    @cached_property
    def dim_country(self) -> DataFrame:
        return models.dim_country(self.country_profile, self.clock.run_ts)


class LandedPanel(Panel):
    """The layers over the tables landed under a folder; what a layer does not need is not read."""

    def __init__(self, spark: SparkSession, base_dir: str, clock: Clock | None = None):
        self.spark, self.base_dir = spark, base_dir
        if clock:
            self.__dict__["clock"] = clock

    @cached_property
    def clock(self) -> Clock:
        return run_clock(self.spark, self.base_dir)

    @cached_property
    def _landing(self) -> tuple[DataFrame, FileState]:
        landing = read_landing(self.spark, self.base_dir)
        return landing, FileState.of(landing)

    @property
    def _buckets(self) -> int:
        return self._landing[1].buckets

    @cached_property
    def typed_lines(self) -> DataFrame:
        """The typed landing, with each line's file, number and landing time.

        A malformed field fails it, and with it all that is built on it.
        """
        return written_once(
            *self._landing,
            "typed_emissions",
            ["iso_code", "year"],
            self._buckets,
            lambda landing: models.typed_lines(landing, LANDING_META),
        )

    @cached_property
    def raw_emissions(self) -> DataFrame:
        return models.stamped(self.typed_lines.drop(*LANDING_META), self.clock.run_ts)

    @cached_property
    def stg_emissions(self) -> DataFrame:
        """Staging reads under half of what a typed landing holds, so only that is saved for it."""
        lines = written_once(*self._landing, "staged_lines", ["iso_code", "year"], self._buckets, models.lines_to_stage)
        return models.stg_emissions(models.stamped(lines, self.clock.run_ts))

    @property
    def stg_emissions_once(self) -> DataFrame:
        """The staged emissions for a job that reads them a single time.

        Such a job types the columns it needs as it reads the landing, which costs less than
        to save them first. If they are saved already, they are read from there.
        """
        landing, state = self._landing
        if is_written(self.spark, state, "staged_lines", self._buckets):
            return self.stg_emissions
        typed = models.typed_lines(models.refusing_malformed(landing), tested=True)
        return models.stg_emissions(models.stamped(typed, self.clock.run_ts))

    @cached_property
    def raw_indicators(self) -> DataFrame:
        return read_indicators_landed(self.spark, self.base_dir)

    @cached_property
    def country_profile(self) -> DataFrame:
        raw = self.raw_indicators
        staged = written_once(
            raw, FileState.of(raw), "staged_indicators", PANEL_KEY, self._buckets, models.stg_indicators
        )
        return models.country_profile(self.stg_emissions, staged)


def raw_emissions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).raw_emissions


def stg_emissions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).stg_emissions


def stg_indicators_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).stg_indicators


def country_profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).country_profile


def emissions_by_source_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).emissions_by_source


def fct_emissions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact, write it clustered by code and year, and read it back."""
    path = f"{new_workspace(spark, 'fct_emissions')}/fct_emissions"
    fact = Panel.from_tables(spark, base_dir).fct_emissions
    clustered_table(fact, path, PANEL_KEY, lookup=["emission_id"], derived=models.fact_derived())
    return spark.read.parquet(path)


def fct_trend_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the trend, write it clustered by code, and read it back."""
    path = f"{new_workspace(spark, 'fct_trend')}/fct_trend"
    trend = Panel.from_tables(spark, base_dir).fct_trend
    clustered_table(trend, path, ["country_code"], lookup=["emission_id"], derived=models.trend_derived())
    return spark.read.parquet(path)


def fct_ranking_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).fct_ranking


def dim_country_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Panel.from_tables(spark, base_dir).dim_country
