"""Reconciled and completed series: one row per area and year from overlapping files, series
without missing years, and the dated history of every indicator row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.operators.filters import reported_emissions
from carbonfold.operators.joins import PANEL_KEY
from carbonfold.operators.windows import key_window, with_previous
from carbonfold.plans import models
from carbonfold.plans.panel import LandedPanel
from carbonfold.schemas import INDICATOR_COLUMNS, LANDING_META
from carbonfold.session import new_workspace
from carbonfold.sinks.writers import publish_version, read_current
from carbonfold.sources.tables import read_indicators_landed


def merge_emissions_files(typed: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per area and year from typed lines of overlapping files and corrections.

    Every field takes its newest value that is not missing, by landing time, file and line, so a truncated
    line hides nothing. ``line_count`` counts a key's lines and ``conflicts`` its fields with differing values.
    All of it is one aggregate over the key.
    """
    fields = [c for c in typed.columns if c not in ("iso_code", "year", *LANDING_META)]

    def newest(c: str):
        line = F.struct("landed_at", "source_file", "line_no", c)
        return F.max(F.when(F.col(c).isNotNull(), line))[c].alias(c)

    conflicts = sum((F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("long") for c in fields), F.lit(0).cast("long"))
    merged = typed.where(F.col("year").isNotNull()).groupBy("iso_code", "year").agg(
        *[newest(c) for c in fields], F.count(F.lit(1)).alias("line_count"), conflicts.alias("conflicts")
    )
    columns = [c for c in typed.columns if c not in LANDING_META]
    return models.stamped(merged, run_ts).select(*columns, "_ingested_at", "line_count", "conflicts")


def gap_free_emissions(stg_emissions: DataFrame) -> DataFrame:
    """CO2 of every area for each year from its first known one to its last, and the yearly change.

    Years between two known ones lie on the straight line between them and are marked as ``filled``; the
    changes of an area add up to its last value minus its first. Of several values of a year the greatest counts.
    """
    known = reported_emissions(stg_emissions).groupBy(*PANEL_KEY).agg(F.max("co2_mt").alias("co2"))
    steps = with_previous(known, "country_code", ["reference_year"], {"_year": "reference_year", "_co2": "co2"})
    years = F.sequence(F.coalesce(F.col("_year") + 1, "reference_year"), "reference_year")
    change = (F.col("co2") - F.col("_co2")) / (F.col("reference_year") - F.col("_year"))
    steps = steps.withColumns({"_known": F.col("reference_year"), "change_mt": change})
    each = steps.withColumn("reference_year", F.explode(years))
    filled = F.col("reference_year") < F.col("_known")
    line = F.col("_co2") + F.col("change_mt") * (F.col("reference_year") - F.col("_year"))
    co2 = F.when(filled, line).otherwise(F.col("co2"))
    return each.select(*PANEL_KEY, co2.alias("co2_mt"), filled.alias("filled"), "change_mt")


def indicator_history(raw_indicators: DataFrame) -> DataFrame:
    """Every version of every indicator row, with the times from and to which it was the current one.

    A version begins where the name or an indicator differs from the key's load before, and ends where the
    next begins; loads without the key end nothing. A key's group holds one row per load.
    """
    key = ["country_code", "year"]
    values = F.struct("country_name", *INDICATOR_COLUMNS)
    loads = raw_indicators.groupBy(*key, "_ingested_at").agg(F.max(values).alias("_values"))
    compared = with_previous(loads, key, ["_ingested_at"], {"_before": "_values"})
    begins = F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_values"))
    version = F.count_if(begins).over(key_window(key, ["_ingested_at"]))
    versions = compared.withColumn("_version", version).groupBy(*key, "_version").agg(
        F.max("_values").alias("_values"),
        F.min("_ingested_at").alias("valid_from"),
        F.count(F.lit(1)).alias("load_count"),
    )
    ended = versions.withColumn("valid_to", F.lead("valid_from").over(key_window(key, ["valid_from"])))
    return ended.select(
        "country_code",
        "_values.country_name",
        "year",
        *[f"_values.{c}" for c in INDICATOR_COLUMNS],
        "valid_from",
        "valid_to",
        "load_count",
    )


# Job entry points: (session, folder of input tables) -> result.


def merge_emissions_files_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged raw emissions table, written and read back; a malformed field fails it unwritten."""
    panel = LandedPanel(spark, base_dir)
    root = f"{new_workspace(spark, 'merged_emissions')}/raw_emissions"
    publish_version(spark, merge_emissions_files(panel.typed_lines, panel.clock.run_ts), root)
    return read_current(spark, root)


def gap_free_emissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return gap_free_emissions(LandedPanel(spark, base_dir).stg_emissions)


def indicator_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicator_history(read_indicators_landed(spark, base_dir))
