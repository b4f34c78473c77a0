"""Publish every layer's relations by name, so that other sessions can query them.

Staging and intermediate relations are views, marts are tables. ``prod`` has the
schemas ``staging``, ``intermediate`` and ``marts``; any other target has its own,
with ``dev_`` in front, and leaves those of ``prod`` alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.plans.panel import Clock, Panel
from carbonfold.plans.refresh import Warehouse, table_writer
from carbonfold.session import new_workspace
from carbonfold.sinks.writers import publish_relation, schema_name, write_version

RELATIONS = {
    "stg_emissions": ("staging", "view"),
    "stg_indicators": ("staging", "view"),
    "country_profile": ("intermediate", "view"),
    "emissions_by_source": ("intermediate", "view"),
    "fct_emissions": ("marts", "table"),
    "fct_trend": ("marts", "table"),
    "fct_ranking": ("marts", "table"),
    "dim_country": ("marts", "table"),
}


def publish_relations(
    spark: SparkSession, raw_emissions: DataFrame, raw_indicators: DataFrame, wh: Warehouse, clock: Clock
) -> DataFrame:
    """Build the eight relations, without checks, and publish them; their names and rows read back."""
    return publish_panel(spark, Panel(raw_emissions, raw_indicators, clock), wh)


def publish_panel(spark: SparkSession, panel: Panel, wh: Warehouse) -> DataFrame:
    """Publish the layers of ``panel``.

    Each is built from the panel's own tables, which join without a shuffle; only
    the trend and the ranking, which read the fact several times, take the written one.
    """
    counts = []
    for name, (layer, kind) in RELATIONS.items():
        version = write_version(getattr(panel, name), wh.table_root(layer, name), table_writer(name))
        path = f"{wh.table_root(layer, name)}/{version}"
        if name == "fct_emissions":
            panel.__dict__[name] = spark.read.parquet(path)
        schema = schema_name(layer, wh.target, "main")
        relation = publish_relation(spark, path, schema, name, kind, f"{wh.root}/schemas")
        counts.append(
            spark.table(relation)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(schema).alias("schema_name"), F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def publish_relations_table(spark: SparkSession, base_dir: str, target: str = "dev") -> DataFrame:
    """Publish the relations of the landed tables for ``target``."""
    wh = Warehouse(new_workspace(spark, "publish_relations"), target)
    return publish_panel(spark, Panel.from_tables(spark, base_dir), wh)
