"""Each model of the chain equals its reference SQL, on a scale table and on the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carbonfold.plans import models, models_sql
from carbonfold.plans.panel import Panel
from tests.helpers import assert_matches_sql

MODELS = [
    ("raw_emissions", models_sql.RAW_EMISSIONS_SQL),
    ("stg_emissions", models_sql.STG_EMISSIONS_SQL),
    ("stg_indicators", models_sql.STG_INDICATORS_SQL),
    ("country_profile", models_sql.COUNTRY_PROFILE_SQL),
    ("emissions_by_source", models_sql.EMISSIONS_BY_SOURCE_SQL),
    ("fct_emissions", models_sql.FCT_EMISSIONS_SQL),
    ("fct_trend", models_sql.FCT_TREND_SQL),
    ("fct_ranking", models_sql.FCT_RANKING_SQL),
    ("dim_country", models_sql.DIM_COUNTRY_SQL),
]


@pytest.mark.parametrize("name,sql", MODELS, ids=[m[0] for m in MODELS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    panel = Panel.from_tables(spark, base)
    assert_matches_sql(getattr(panel, name), sql, base)


def test_ranking_equals_plain_rank_windows(spark, sf001):
    panel = Panel.from_tables(spark, sf001)
    fact = panel.fct_emissions
    by_window = fact
    for name, value in (
        ("co2_rank", F.col("co2_mt")),
        ("co2_per_capita_rank", F.try_divide("co2_mt", "population")),
        ("fossil_rank", F.col("fossil_share")),
    ):
        order = Window.partitionBy("reference_year").orderBy(value.desc_nulls_last())
        by_window = by_window.withColumn(name, F.rank().over(order).cast("long"))
    ranking = models.fct_ranking(fact, panel.clock.run_ts)
    by_window = by_window.select(*ranking.columns)
    assert by_window.exceptAll(ranking).isEmpty() and ranking.exceptAll(by_window).isEmpty()
