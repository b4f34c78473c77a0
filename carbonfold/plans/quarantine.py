"""Refresh the marts without the dirty rows, and keep those aside with their reasons.

A line with a malformed field is set aside by itself. An area and year with a
value out of range, or with contradicting rows, is held back from every layer,
so that the layer checks pass on what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.functions import surrogate_key
from carbonfold.operators.joins import PANEL_KEY
from carbonfold.plans import models
from carbonfold.plans.landed import bucketed, bucketed_in_place
from carbonfold.plans.loads import failing_fields, is_clean_line
from carbonfold.plans.panel import Clock, Panel, run_clock
from carbonfold.plans.quality import intermediate_relations, range_failing_rows
from carbonfold.plans.refresh import ChecksFailed, Warehouse, build_layer, check_and_publish
from carbonfold.session import new_workspace, wide_rows_compiled
from carbonfold.sinks.writers import publish_version, read_current, version_name
from carbonfold.sources.tables import read_indicators_landed, read_landing


def keys_held_back(panel: Panel) -> DataFrame:
    """(country_code, reference_year, reason) for each range check a key breaks and for contradicting rows."""
    out_of_range = range_failing_rows(panel).select(
        *PANEL_KEY, F.concat_ws(" ", "model", "column_name", F.lit("out of range")).alias("reason")
    )
    stg = panel.stg_emissions
    row = F.struct(*[c for c in stg.columns if c not in PANEL_KEY])
    several = stg.groupBy(*PANEL_KEY).agg(F.min(row).alias("a"), F.max(row).alias("b")).where("a <> b")
    contradicting = several.select(*PANEL_KEY, F.lit("stg_emissions has different rows").alias("reason"))
    return out_of_range.unionByName(contradicting).distinct()


def lines_set_aside(landing: DataFrame) -> DataFrame:
    """The whole landed lines with malformed fields, each with those fields as its reason."""
    named = F.transform(failing_fields(), lambda f: F.concat(f["field"], F.lit(" is "), f["value"]))
    return landing.where(~is_clean_line()).withColumn("reason", F.array_join(named, "; "))


def rows_set_aside(staged: DataFrame, held: DataFrame) -> DataFrame:
    """The whole staged rows of the keys held back, each with all reasons of its key."""
    reasons = held.groupBy(*PANEL_KEY).agg(F.array_join(F.sort_array(F.collect_set("reason")), "; ").alias("reason"))
    return staged.join(reasons, PANEL_KEY).select(*staged.columns, "reason")


def refresh_with_quarantine(
    spark: SparkSession, landing: DataFrame, raw_indicators: DataFrame, wh: Warehouse, clock: Clock
) -> DataFrame:
    """Publish all marts from the clean keys; their fact rows with rank and yearly change.

    What is set aside is written to the warehouse's ``quarantine`` tables.
    """
    rows = landing.count()
    with wide_rows_compiled(spark):
        publish_version(spark, lines_set_aside(landing), wh.table_root("quarantine", "emissions_lines"))
    typed = models.stamped(models.typed_lines(landing.where(is_clean_line()), tested=True), clock.run_ts)
    staged = {
        "stg_emissions": bucketed(models.stg_emissions(typed), "staged_emissions", PANEL_KEY, rows),
        "stg_indicators": bucketed(models.stg_indicators(raw_indicators), "staged_indicators", PANEL_KEY, rows),
    }
    held_root = wh.table_root("quarantine", "keys")
    publish_version(spark, keys_held_back(Panel.from_staged(**staged, clock=clock)), held_root)
    held = bucketed(read_current(spark, held_root), "keys_held_back", PANEL_KEY, rows)

    kept, written = {}, {}
    for name, df in staged.items():
        publish_version(spark, rows_set_aside(df, held).distinct(), wh.table_root("quarantine", name))
        version, root = version_name(), wh.table_root("staging", name)
        rest = df.join(held, PANEL_KEY, "left_anti").select(*df.columns).distinct()
        kept[name] = bucketed_in_place(rest, f"{root}/{version}", PANEL_KEY, rows)
        written[name] = version, kept[name]
    report, passed = check_and_publish(spark, wh, "staging", written)
    # Later layers are built from the staged tables too, which join without a shuffle.
    panel = Panel.from_staged(**kept, clock=clock)
    if passed:
        report, passed = build_layer(spark, wh, "intermediate", kept, clock)
    if passed:
        report, passed = build_layer(spark, wh, "marts", intermediate_relations(panel), clock)
    if not passed:
        raise ChecksFailed("; ".join(f"{r[1]}.{r[2]} {r[3]}: {r[4]}" for r in report if r[5] == "fail"))
    # Each key has one row now, and the trend holds every row of the fact.
    trend, ranking = (read_current(spark, wh.table_root("marts", name)) for name in ("fct_trend", "fct_ranking"))
    return (
        trend.drop("emission_id")
        .join(ranking.select(*PANEL_KEY, "co2_rank"), PANEL_KEY, "left")
        .withColumn("emission_id", surrogate_key(*PANEL_KEY))
        .select(
            "emission_id", *PANEL_KEY, "co2_mt", "fossil_share", "energy_profile", "co2_rank", "co2_yoy_change_mt"
        )
    )


def refresh_with_quarantine_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the marts of the landed tables in a fresh warehouse, without the dirty rows."""
    wh = Warehouse(new_workspace(spark, "quarantine"))
    inputs = read_landing(spark, base_dir), read_indicators_landed(spark, base_dir)
    return refresh_with_quarantine(spark, *inputs, wh, run_clock(spark, base_dir))
