"""Data checks of each layer and data-quality reports over the raw and staged tables.

The layer suites are the panel's declared checks; ``run_checks`` computes all
``not_null`` and ``accepted_range`` checks of one relation in one aggregate.
The reports are grouped aggregates or equi-joins of aggregated keys, so none
gathers a large group into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonfold.operators.checks import (
    accepted_range,
    failing_rows,
    finalize_report,
    freshness,
    not_null,
    run_checks,
    unique,
)
from carbonfold.operators.filters import drop_missing_code, positive_population
from carbonfold.operators.joins import PANEL_KEY
from carbonfold.operators.windows import with_previous
from carbonfold.plans import models
from carbonfold.plans.loads import LoadWindow, batch_records, load_window, winning_records
from carbonfold.plans.panel import Panel, run_clock
from carbonfold.schemas import FRESHNESS_HOURS, INDICATOR_COLUMNS, LANDING_META
from carbonfold.sources.tables import read_indicators_landed, read_landing, read_pages

# The declared checks of each layer: not_null, unique and inclusive accepted
# ranges, with the bounds the panel documents.
STAGING_CHECKS = [
    not_null("stg_emissions", "country_code"),
    not_null("stg_emissions", "reference_year"),
    accepted_range("stg_emissions", "co2_mt", 0, 40000),
    accepted_range("stg_emissions", "oil_co2_mt", 0, 10000),
    not_null("stg_indicators", "country_code"),
    not_null("stg_indicators", "reference_year"),
    accepted_range("stg_indicators", "renewable_energy_pct", 0, 100),
    accepted_range("stg_indicators", "electricity_access_pct", 0, 100),
]

INTERMEDIATE_CHECKS = [
    not_null("country_profile", "country_code"),
    not_null("country_profile", "reference_year"),
    not_null("emissions_by_source", "country_code"),
    not_null("emissions_by_source", "reference_year"),
    accepted_range("emissions_by_source", "fossil_share", 0, 1.1),
]

MART_CHECKS = [
    not_null("fct_emissions", "emission_id"),
    unique("fct_emissions", "emission_id"),
    not_null("fct_emissions", "country_code"),
    not_null("fct_emissions", "reference_year"),
    accepted_range("fct_emissions", "co2_mt", 0, 40000),
    not_null("dim_country", "country_key"),
    unique("dim_country", "country_key"),
    not_null("fct_trend", "emission_id"),
    unique("fct_trend", "emission_id"),
    not_null("fct_trend", "country_code"),
    not_null("fct_ranking", "country_code"),
    not_null("fct_ranking", "reference_year"),
]

RANGE_CHECKS = [c for c in STAGING_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS if c.kind == "accepted_range"]


def check_layer(relations: dict[str, DataFrame], checks) -> DataFrame:
    """The report of one layer's checks, one row per check in declaration order."""
    return finalize_report(run_checks(relations, checks))


def staging_relations(panel: Panel) -> dict[str, DataFrame]:
    return {"stg_emissions": panel.stg_emissions, "stg_indicators": panel.stg_indicators}


def intermediate_relations(panel: Panel) -> dict[str, DataFrame]:
    return {"country_profile": panel.country_profile, "emissions_by_source": panel.emissions_by_source}


def mart_relations(panel: Panel, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four marts; trend and ranking derive from ``fact`` when one is given."""
    fact = fact if fact is not None else panel.fct_emissions
    return {
        "fct_emissions": fact,
        "dim_country": panel.dim_country,
        "fct_trend": models.fct_trend(fact),
        "fct_ranking": models.fct_ranking(fact, panel.clock.run_ts),
    }


def source_freshness(raw_emissions: DataFrame, raw_indicators: DataFrame, as_of: datetime) -> DataFrame:
    """Pass, warn or error for the age of each raw source's newest load time."""
    sources = {"emissions": raw_emissions, "indicators": raw_indicators}
    return freshness(raw_indicators.sparkSession, sources, FRESHNESS_HOURS, as_of)


def range_failing_rows(panel: Panel) -> DataFrame:
    """Every row breaking a range check of staging, intermediate or marts, once per check."""
    relations = {
        "stg_emissions": panel.stg_emissions,
        "stg_indicators": panel.stg_indicators,
        "emissions_by_source": panel.emissions_by_source,
        "fct_emissions": panel.fct_emissions,
    }
    return failing_rows(relations, RANGE_CHECKS, ["country_code", "reference_year"])


def indicator_key_duplicates(raw_indicators: DataFrame) -> DataFrame:
    """Raw indicator keys with more than one row: rows, loads and distinct versions."""
    version = F.struct("country_name", *INDICATOR_COLUMNS)
    per = raw_indicators.where(F.col("country_code").isNotNull()).groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_ingested_at").alias("n_loads"),
        F.count_distinct(version).alias("n_versions"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    return per.where(F.col("n_rows") > 1)


def emissions_key_duplicates(stg_e: DataFrame) -> DataFrame:
    """Staged emissions keys that occur more than once, with their distinct row count."""
    per = stg_e.groupBy(*PANEL_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*stg_e.columns)).alias("n_distinct"),
    )
    return per.where(F.col("n_rows") > 1)


def year_gap_rows(fact: DataFrame) -> DataFrame:
    """Fact keys whose previous fact year is not the year before."""
    keys = fact.select(*PANEL_KEY).distinct()
    prev = with_previous(keys, "country_code", ["reference_year"], {"previous_year": "reference_year"})
    return prev.where(F.col("previous_year") < F.col("reference_year") - 1).select(
        "country_code",
        "reference_year",
        "previous_year",
        (F.col("reference_year") - F.col("previous_year")).alias("gap_years"),
    )


def indicator_coverage(stg_i: DataFrame) -> DataFrame:
    """Per year: staged codes and how many report each indicator."""
    names = {
        "renewable_energy_pct": "renewable_energy",
        "renewable_electricity_pct": "renewable_electricity",
        "energy_use_per_capita_kgoe": "energy_use",
        "electricity_access_pct": "electricity_access",
        "urban_population_pct": "urban_population",
    }
    return stg_i.groupBy("reference_year").agg(
        F.count(F.lit(1)).alias("codes"), *[F.count(c).alias(n) for c, n in names.items()]
    )


def emissions_coverage(stg_e: DataFrame) -> DataFrame:
    """Per year: staged rows and how many carry each key measure."""
    fuel = F.col("coal_co2_mt").isNotNull() & F.col("oil_co2_mt").isNotNull() & F.col("gas_co2_mt").isNotNull()
    return stg_e.groupBy("reference_year").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count("co2_mt").alias("with_co2"),
        F.count("population").alias("with_population"),
        F.count("gdp_usd").alias("with_gdp"),
        F.count("consumption_co2_mt").alias("with_consumption"),
        F.count(F.when(fuel, F.lit(1))).alias("with_fuel_split"),
    )


def join_coverage(stg_e: DataFrame, stg_i: DataFrame) -> DataFrame:
    """Per year: profile rows, those matched by an indicator row, and indicator-only keys.

    Both sides are reduced to keys first (with row counts), so the full join
    is between aggregates.
    """
    emissions = positive_population(stg_e).groupBy(*PANEL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    indicators = stg_i.select(*PANEL_KEY).distinct().withColumn("_i", F.lit(1))
    keys = emissions.join(indicators, PANEL_KEY, "full")
    return keys.groupBy("reference_year").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("profile_rows"),
        F.coalesce(F.sum(F.when(F.col("_i") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.count(F.when(F.col("_n").isNull(), F.lit(1))).alias("indicator_only_keys"),
    )


def watermark_laggards(raw_indicators: DataFrame) -> DataFrame:
    """Codes whose latest loaded year equals the watermark and so hold it back."""
    per = raw_indicators.groupBy("country_code").agg(
        F.max("country_name").alias("country_name"),
        F.max("year").alias("latest_year"),
        F.count(F.lit(1)).alias("rows"),
    )
    watermark = per.agg(F.min("latest_year")).scalar()
    return per.where(F.col("latest_year") == watermark).select(
        "country_code", "country_name", "latest_year", watermark.alias("watermark"), "rows"
    )


def indicator_revisions(stg_i: DataFrame, pages: DataFrame, window: LoadWindow) -> DataFrame:
    """Indicator values the pending load would change: current staged value against the
    newest fetched one, for keys already staged."""
    if window.up_to_date:
        return stg_i.sparkSession.createDataFrame(
            [], "country_code string, year bigint, indicator_column string, old_value double, new_value double, change double"
        )
    new = winning_records(batch_records(pages, window)).select(
        "country_code", "year", "indicator_column", F.col("value").alias("new_value")
    )
    current = stg_i.unpivot(
        ["country_code", "reference_year"], list(INDICATOR_COLUMNS), "indicator_column", "old_value"
    ).withColumnRenamed("reference_year", "year")
    joined = current.join(new, ["country_code", "year", "indicator_column"])
    return joined.where(
        F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value"))
    ).select(
        "country_code",
        "year",
        "indicator_column",
        "old_value",
        "new_value",
        (F.col("new_value") - F.col("old_value")).alias("change"),
    )


# Ratio to both neighbouring years above which a CO2 total is taken for a unit
# error (kilotonnes given as megatonnes is a factor of a thousand).
SPIKE_RATIO = 300.0


def unit_spikes(stg_e: DataFrame, ratio: float = SPIKE_RATIO) -> DataFrame:
    """Staged CO2 totals at least ``ratio`` times those of the years next to them in the same area.

    A jump of that size is the signature of a total given in kilotonnes as
    megatonnes. A year is compared with the year before and the year after, as
    far as they have a positive total; one of them is enough, so an area's
    newest year is tested too. Of repeated lines the greatest total counts.
    """
    points = (
        stg_e.where(F.col("co2_mt") > 0).groupBy("country_code", "reference_year").agg(F.max("co2_mt").alias("co2_mt"))
    )
    w = Window.partitionBy("country_code").orderBy("reference_year")

    def neighbour(shift: int) -> Column:
        beside = F.lag("reference_year", shift).over(w) == F.col("reference_year") - shift
        return F.when(beside, F.lag("co2_mt", shift).over(w))

    near = points.withColumns({"previous_co2_mt": neighbour(1), "next_co2_mt": neighbour(-1)})
    return (
        near.withColumn("spike_ratio", F.col("co2_mt") / F.greatest("previous_co2_mt", "next_co2_mt"))
        .where(F.col("spike_ratio") >= F.lit(ratio))
        .select("country_code", "reference_year", "co2_mt", "previous_co2_mt", "next_co2_mt", "spike_ratio")
    )


def landing_overlap(landing: DataFrame) -> DataFrame:
    """Per landed file: its lines, how many repeat the exact fields of a line in
    another file (the overlap between consecutive downloads), and its distinct lines.

    Lines are compared on every field, by a SHA-256 digest of them all, so the
    wide text itself is never shuffled. Lines are first counted per file and
    content, so a line repeated very often collapses before any shuffle.
    """
    fields = [F.col(c).cast("string") for c in landing.columns if c not in LANDING_META]
    # With its length in front, no field can run into the next; NULL differs from empty text.
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    content = F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256)).alias("_content")
    per_file = landing.groupBy("source_file", content).agg(
        F.count(F.lit(1)).alias("_n"), F.max("landed_at").alias("_landed_at")
    )
    spread = per_file.withColumn("_files", F.count(F.lit(1)).over(Window.partitionBy("_content")))
    return spread.groupBy("source_file").agg(
        F.max("_landed_at").alias("landed_at"),
        F.sum("_n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_files") > 1, F.col("_n"))), F.lit(0)).cast("long").alias(
            "lines_in_other_files"
        ),
        F.count(F.lit(1)).alias("distinct_lines"),
    )


# Job entry points: (session, folder of input tables) -> report.


def check_staging_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_layer(staging_relations(Panel.from_tables(spark, base_dir)), STAGING_CHECKS)


def check_intermediate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_layer(intermediate_relations(Panel.from_tables(spark, base_dir)), INTERMEDIATE_CHECKS)


def check_marts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the four marts; the fact is materialized once and the others derive from it."""
    panel = Panel.from_tables(spark, base_dir).materialize_fact()
    return check_layer(mart_relations(panel), MART_CHECKS)


def check_freshness_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freshness right after an emissions load; only the codes of the landed lines are read."""
    clock = run_clock(spark, base_dir)
    loaded = models.stamped(drop_missing_code(read_landing(spark, base_dir), "iso_code"), clock.run_ts)
    return source_freshness(loaded, read_indicators_landed(spark, base_dir), clock.as_of)


def check_failing_rows_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return range_failing_rows(Panel.from_tables(spark, base_dir))


def indicator_key_duplicates_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_key_duplicates(read_indicators_landed(spark, base_dir))


def emissions_key_duplicates_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return emissions_key_duplicates(Panel.from_tables(spark, base_dir).stg_emissions)


def year_gap_rows_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_gap_rows(Panel.from_tables(spark, base_dir).fct_emissions)


def indicator_coverage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_coverage(Panel.from_tables(spark, base_dir).stg_indicators)


def emissions_coverage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return emissions_coverage(Panel.from_tables(spark, base_dir).stg_emissions)


def join_coverage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = Panel.from_tables(spark, base_dir)
    return join_coverage(panel.stg_emissions, panel.stg_indicators)


def watermark_laggards_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return watermark_laggards(read_indicators_landed(spark, base_dir))


def landing_overlap_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_overlap(read_landing(spark, base_dir))


def unit_spikes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return unit_spikes(Panel.from_tables(spark, base_dir).stg_emissions)


def indicator_revisions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = Panel.from_tables(spark, base_dir)
    window = load_window(panel.raw_indicators, panel.clock.current_year)
    return indicator_revisions(panel.stg_indicators, read_pages(spark, base_dir), window)
