"""Every operator of the library as a job over the landed tables.

Each function takes a session and the folder holding ``co2_landing``,
``indicators_landed`` and ``indicator_pages``, applies one operator to the
whole tables (or to the layer the operator works on) and returns the result,
so an operator can be run, timed and inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.functions import energy_profile, fossil_total, safe_divide, surrogate_key, trade_gap
from carbonfold.operators import filters
from carbonfold.operators.checks import run_checks
from carbonfold.operators.joins import enrich_left_join, fact_inner_join
from carbonfold.plans.loads import load_window
from carbonfold.plans.panel import Panel, run_clock
from carbonfold.plans.quality import INTERMEDIATE_CHECKS, MART_CHECKS, STAGING_CHECKS
from carbonfold.plans.refresh import LAYER_CHECKS
from carbonfold.session import new_workspace
from carbonfold.sinks.writers import publish_version, publish_view, read_current, schema_name
from carbonfold.sources.pages import all_page_records, page_records
from carbonfold.sources.tables import read_indicators_landed, read_landing, read_pages

ALL_CHECKS = STAGING_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS
KEY = ["country_code", "reference_year"]


def _panel(spark: SparkSession, base_dir: str) -> Panel:
    return Panel.from_tables(spark, base_dir)


def _relations(panel: Panel) -> dict[str, DataFrame]:
    return {
        "stg_emissions": panel.stg_emissions,
        "stg_indicators": panel.stg_indicators,
        "country_profile": panel.country_profile,
        "emissions_by_source": panel.emissions_by_source,
        "fct_emissions": panel.fct_emissions,
        "dim_country": panel.dim_country,
        "fct_trend": panel.fct_trend,
        "fct_ranking": panel.fct_ranking,
    }


# Sources and sinks


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan a landed table by name, keeping only the columns a later step reads."""
    return read_landing(spark, base_dir).select("source_file", "line_no", "iso_code", "year", "co2")


def overwrite_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh: the typed emissions rows replace a table that holds the landed text, data and schema."""
    root = f"{new_workspace(spark, 'overwrite_sink')}/raw_emissions"
    publish_version(spark, read_landing(spark, base_dir), root)
    publish_version(spark, _panel(spark, base_dir).raw_emissions, root)
    return read_current(spark, root)


def view_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staged emissions as a view in the staging schema and query it."""
    view = publish_view(_panel(spark, base_dir).stg_emissions, schema_name("staging", "prod", "main"), "stg_emissions")
    return spark.table(view)


# Filters


def drop_missing_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.drop_missing_code(read_landing(spark, base_dir), "iso_code")


def keep_observed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.keep_observed_records(all_page_records(read_pages(spark, base_dir)))


def keep_iso3_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.keep_iso3_codes(page_records(read_pages(spark, base_dir)))


def drop_pseudo_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.drop_pseudo_codes(_panel(spark, base_dir).raw_emissions, "iso_code")


def year_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.year_floor(_panel(spark, base_dir).raw_emissions, "year")


def positive_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.positive_population(_panel(spark, base_dir).stg_emissions_once)


def reported_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.reported_emissions(_panel(spark, base_dir).stg_emissions_once)


def incremental_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records within the years the next incremental load takes."""
    clock = run_clock(spark, base_dir)
    window = load_window(read_indicators_landed(spark, base_dir), clock.current_year)
    records = page_records(read_pages(spark, base_dir))
    return filters.incremental_window(records, window.watermark, window.current_year)


# Joins


def enrich_left_join_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _panel(spark, base_dir)
    indicators = p.stg_indicators.drop("country_name", "_ingested_at")
    return enrich_left_join(p.stg_emissions.select(*KEY, "population", "co2_mt"), indicators)


def fact_inner_join_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _panel(spark, base_dir)
    return fact_inner_join(
        p.country_profile.select(*KEY, "population", "energy_profile"),
        p.emissions_by_source.select(*KEY, "co2_mt", "fossil_share"),
    )


# Windows


def _trend_column(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    return _panel(spark, base_dir).fct_trend.select("emission_id", *KEY, column)


def yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend_column(spark, base_dir, "co2_yoy_change_mt")


def yoy_change_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend_column(spark, base_dir, "co2_yoy_change_pct")


def share_yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend_column(spark, base_dir, "fossil_share_yoy_change")


def _rank_column(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    return _panel(spark, base_dir).fct_ranking.select(*KEY, column)


def rank_by_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rank_column(spark, base_dir, "co2_rank")


def rank_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rank_column(spark, base_dir, "co2_per_capita_rank")


def rank_by_fossil_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rank_column(spark, base_dir, "fossil_rank")


# Derived columns


def source_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = _panel(spark, base_dir).stg_emissions_once
    return filters.reported_emissions(stg).select(
        *KEY,
        *[
            safe_divide(f"{part}_mt", "co2_mt").alias(f"{name}_share")
            for part, name in (("coal_co2", "coal"), ("oil_co2", "oil"), ("gas_co2", "gas"), ("land_use_change_co2", "land_use"))
        ],
    )


def fossil_total_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = _panel(spark, base_dir).stg_emissions_once
    return stg.select(*KEY, fossil_total("coal_co2_mt", "oil_co2_mt", "gas_co2_mt").alias("fossil_co2_mt"))


def fossil_share_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = filters.reported_emissions(_panel(spark, base_dir).stg_emissions_once)
    fossil = fossil_total("coal_co2_mt", "oil_co2_mt", "gas_co2_mt")
    return stg.select(*KEY, safe_divide(fossil, F.col("co2_mt")).alias("fossil_share"))


def trade_gap_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = filters.reported_emissions(_panel(spark, base_dir).stg_emissions_once)
    return stg.select(*KEY, trade_gap("consumption_co2_mt", "co2_mt").alias("emissions_trade_gap_mt"))


def gdp_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    return _panel(spark, base_dir).country_profile.select(*KEY, "gdp_usd", "population", "gdp_per_capita_usd")


def energy_profile_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    stg_i = _panel(spark, base_dir).stg_indicators
    return stg_i.select(*KEY, "renewable_energy_pct", energy_profile("renewable_energy_pct").alias("energy_profile"))


def surrogate_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = _panel(spark, base_dir).stg_emissions_once
    return stg.select(*KEY, surrogate_key("country_code", "reference_year").alias("emission_id"))


def audit_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    return _panel(spark, base_dir).raw_emissions.select("iso_code", "year", "_ingested_at")


# Checks


def _checks_of_kind(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    checks = [c for c in ALL_CHECKS if c.kind == kind]
    return run_checks(_relations(_panel(spark, base_dir)), checks).drop("_order")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks_of_kind(spark, base_dir, "not_null")


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks_of_kind(spark, base_dir, "unique")


def check_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return _checks_of_kind(spark, base_dir, "accepted_range")


def check_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """All declared checks of every layer in one report, with the layer of each."""
    layer_of = {c: layer for layer, checks in LAYER_CHECKS.items() for c in checks}
    panel = _panel(spark, base_dir).materialize_fact()
    report = run_checks(_relations(panel), ALL_CHECKS)
    mapping = F.create_map(*[x for i, c in enumerate(ALL_CHECKS) for x in (F.lit(i), F.lit(layer_of[c]))])
    return report.select(mapping[F.col("_order")].alias("layer"), "model", "column_name", "check_name", "failures", "status")
