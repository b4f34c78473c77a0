"""Bring the published marts up to date with what landed since the last run.

Only what late lines or changed indicators touch changes: the fact rows of the keys
they name, the trend and the dimension of those keys' areas, and the ranking of
their years. The rest stays as published. Lines and indicators are saved in the same
buckets of area and year, so telling touched keys from others shuffles neither.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonfold.operators.joins import PANEL_KEY
from carbonfold.plans import models
from carbonfold.plans.landed import bucketed
from carbonfold.plans.loads import LoadRefused, load_indicators
from carbonfold.plans.panel import run_clock
from carbonfold.plans.refresh import Warehouse, table_writer
from carbonfold.plans.schedule import last_due
from carbonfold.session import latest_instant, materialize, new_workspace
from carbonfold.sinks.writers import publish_version, read_current
from carbonfold.sources.tables import read_indicators_landed, read_landing, read_pages


def _fact(stg_e: DataFrame, stg_i: DataFrame, run_ts: datetime) -> DataFrame:
    return models.fct_emissions(models.country_profile(stg_e, stg_i), models.emissions_by_source(stg_e), run_ts)


def touched_keys(late: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of late staged lines, and of staged indicators whose renewable share changed.

    No other indicator enters the fact.
    """
    old, new = (df.select(*PANEL_KEY, "renewable_energy_pct") for df in (before, after))
    changed = old.subtract(new).unionByName(new.subtract(old))
    return late.select(*PANEL_KEY).unionByName(changed.select(*PANEL_KEY)).distinct()


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per emission_id whose distinct rows differ, the time of the update aside."""
    values = [c for c in old.columns if c != "updated_at"]
    rows = (
        old.select(*values, F.lit(True).alias("old"), F.lit(False).alias("new"))
        .unionByName(new.select(*values, F.lit(False).alias("old"), F.lit(True).alias("new")))
        .groupBy(*values)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )

    def greatest(side: str, column: str, name: str):
        return F.max(F.when(F.col(side), F.col(column))).alias(f"{side}_{name}")

    keys = rows.groupBy("emission_id", *PANEL_KEY).agg(
        F.max(F.col("old") != F.col("new")).alias("differs"),
        F.when(F.max("old"), F.lit("changed")).otherwise(F.lit("added")).alias("change"),
        *[greatest(side, "co2_mt", "co2_mt") for side in ("old", "new")],
        *[greatest(side, "energy_profile", "profile") for side in ("old", "new")],
    )
    return keys.where("differs").drop("differs")


@dataclass(frozen=True)
class FactUpdate:
    """The fact as published and as updated, with what lies behind the difference."""

    published: DataFrame
    updated: DataFrame
    replaced: DataFrame  # the published rows of the touched keys
    rebuilt: DataFrame  # their updated rows
    touched: DataFrame
    profile_before: DataFrame
    profile_after: DataFrame


def publish_mart(spark: SparkSession, wh: Warehouse, name: str, mart: DataFrame) -> DataFrame:
    """Make ``mart`` the current version of the table ``name``, clustered as that mart is; read it back."""
    root = wh.table_root("marts", name)
    publish_version(spark, mart, root, writer=table_writer(name))
    return read_current(spark, root)


def publish_updated_fact(
    spark: SparkSession,
    landing: DataFrame,
    before: DataFrame,
    after: DataFrame,
    wh: Warehouse,
    last_run: datetime,
    run_ts: datetime,
) -> FactUpdate:
    """Publish the fact as of ``last_run`` and then the updated one.

    ``before`` and ``after`` are the raw indicators at the last run and now.
    """
    rows = landing.count()
    typed = bucketed(models.typed_lines(landing, ["landed_at"]), "typed_emissions", ["iso_code", "year"], rows)
    lines = models.stamped(typed, run_ts)
    late = F.col("landed_at") >= F.lit(last_run)
    staged, stg_old, stg_new = (models.stg_emissions(df) for df in (lines, lines.where(~late), lines.where(late)))
    stg_before, stg_after = (
        bucketed(models.stg_indicators(df), "staged_indicators", PANEL_KEY, rows) for df in (before, after)
    )
    published = publish_mart(spark, wh, "fct_emissions", _fact(stg_old, stg_before, last_run))

    touched = bucketed(touched_keys(stg_new, stg_before, stg_after), "touched_keys", PANEL_KEY, rows)
    replaced = _fact(stg_old.join(touched, PANEL_KEY, "left_semi"), stg_before, last_run)
    rebuilt = materialize(_fact(staged.join(touched, PANEL_KEY, "left_semi"), stg_after, run_ts))
    rest = _fact(stg_old.join(touched, PANEL_KEY, "left_anti"), stg_before, last_run)
    updated = publish_mart(spark, wh, "fct_emissions", rest.unionByName(rebuilt))
    profiles = models.country_profile(stg_old, stg_before), models.country_profile(staged, stg_after)
    return FactUpdate(published, updated, replaced, rebuilt, touched, *profiles)


def update_fact(*args) -> DataFrame:
    """Publish the updated fact, see ``publish_updated_fact``; every key added or changed."""
    update = publish_updated_fact(*args)
    return fact_changes(update.replaced, update.rebuilt)


def rebuilt_where(
    published: DataFrame, touched: DataFrame, key: str, rebuild: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``published`` with the rows of the touched ``key`` values built again by ``rebuild``."""
    return published.join(touched, key, "left_anti").select(*published.columns).unionByName(rebuild(touched))


def figure_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every area and year of the ranking ``new`` that ``old`` lacks or whose figures differ, with both.

    The figures are the rank, the change since the previous fact year and the profile; copies count once.
    """
    sides = {"old": old, "new": new}
    rows = reduce(
        DataFrame.unionByName,
        [df.select(*PANEL_KEY, "co2_rank", "co2_mt", "energy_profile", F.lit(s).alias("_side")) for s, df in sides.items()],
    )

    def of(side: str, column: str) -> Column:
        return F.when(F.col("_side") == side, F.col(column))

    keys = rows.groupBy(*PANEL_KEY).agg(
        *[F.max(F.col("_side") == s).alias(f"in_{s}") for s in sides],
        *[F.min(of(s, "co2_rank")).alias(f"{s}_rank") for s in sides],
        *[F.max(of(s, "co2_mt")).alias(f"{s}_co2") for s in sides],
        *[F.max(of(s, "energy_profile")).alias(f"{s}_profile") for s in sides],
    )
    earlier = Window.partitionBy("country_code").orderBy("reference_year").rowsBetween(Window.unboundedPreceding, -1)
    for s in sides:
        total = F.when(F.col(f"in_{s}"), F.struct(F.col(f"{s}_co2").alias("co2")))
        keys = keys.withColumn(f"{s}_yoy_mt", F.col(f"{s}_co2") - F.last(total, ignorenulls=True).over(earlier)["co2"])
    figures = ("rank", "yoy_mt", "profile")
    same = F.col("in_old")
    for c in figures:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return keys.where(F.col("in_new") & ~same).select(
        *PANEL_KEY,
        F.when(F.col("in_old"), "changed").otherwise("added").alias("change"),
        *[f"{side}_{c}" for c in figures for side in ("old", "new")],
    )


def update_marts(
    spark: SparkSession,
    landing: DataFrame,
    before: DataFrame,
    after: DataFrame,
    wh: Warehouse,
    last_run: datetime,
    run_ts: datetime,
) -> DataFrame:
    """Publish all marts as of ``last_run`` and then the updated ones; every ranked figure that moved.

    ``before`` and ``after`` are the raw indicators at the last run and now. A late line, even a copy,
    can move the ranks of its whole year, but those of no other.
    """
    update = publish_updated_fact(spark, landing, before, after, wh, last_run, run_ts)
    trend = publish_mart(spark, wh, "fct_trend", models.fct_trend(update.published))
    ranking = publish_mart(spark, wh, "fct_ranking", models.fct_ranking(update.published, last_run))
    dimension = publish_mart(spark, wh, "dim_country", models.dim_country(update.profile_before, last_run))

    areas = materialize(update.touched.select("country_code").distinct())
    years = materialize(update.touched.select("reference_year").distinct())

    def trend_of(codes: DataFrame) -> DataFrame:
        return models.fct_trend(update.updated.join(codes, "country_code", "left_semi"))

    def ranking_of(own: DataFrame) -> DataFrame:
        return models.fct_ranking(update.updated.join(own, "reference_year", "left_semi"), run_ts)

    def dimension_of(codes: DataFrame) -> DataFrame:
        keys = codes.withColumnRenamed("country_key", "country_code")
        return models.dim_country(update.profile_after.join(keys, "country_code", "left_semi"), run_ts)

    publish_mart(spark, wh, "fct_trend", rebuilt_where(trend, areas, "country_code", trend_of))
    new_ranking = publish_mart(spark, wh, "fct_ranking", rebuilt_where(ranking, years, "reference_year", ranking_of))
    codes = areas.withColumnRenamed("country_code", "country_key")
    publish_mart(spark, wh, "dim_country", rebuilt_where(dimension, codes, "country_key", dimension_of))
    return figure_changes(ranking, new_ranking)


def _since_last_run(
    spark: SparkSession, base_dir: str, last_run: datetime | None, update: Callable[..., DataFrame]
) -> DataFrame:
    """Run ``update`` over the landed tables, with the indicator load that is due."""
    landing, existing = read_landing(spark, base_dir), read_indicators_landed(spark, base_dir)
    clock = run_clock(spark, base_dir)
    last_run = last_run or last_due(latest_instant(landing, "landed_at") or clock.run_ts)
    wh = Warehouse(new_workspace(spark, update.__name__))
    root = wh.table_root("raw", "raw_indicators")
    try:
        after = load_indicators(spark, existing, read_pages(spark, base_dir), root, clock.current_year, clock.run_ts).table
    except LoadRefused:
        after = existing
    return update(spark, landing, existing, after, wh, last_run, clock.run_ts)


def update_fact_table(spark: SparkSession, base_dir: str, last_run: datetime | None = None) -> DataFrame:
    """The fact's changes since ``last_run``, by default the last one due before the newest emissions line."""
    return _since_last_run(spark, base_dir, last_run, update_fact)


def update_marts_table(spark: SparkSession, base_dir: str, last_run: datetime | None = None) -> DataFrame:
    """The ranked figures that moved since ``last_run``, by default as for the fact."""
    return _since_last_run(spark, base_dir, last_run, update_marts)
