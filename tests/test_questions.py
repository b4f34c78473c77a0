"""Business-question reports equal their reference SQL; approximate ones stay within bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carbonfold.operators.ranking import approx_rank_desc
from carbonfold.plans import questions as q
from carbonfold.plans import questions_sql as sql
from carbonfold.plans.panel import Panel
from tests.helpers import assert_matches_sql

EXACT = [
    ("top_emitters", q.top_emitters_report, sql.TOP_EMITTERS_SQL),
    ("trend_summary", q.trend_summary_report, sql.TREND_SUMMARY_SQL),
    ("fossil_dependency", q.fossil_dependency_report, sql.FOSSIL_DEPENDENCY_SQL),
    ("top_per_capita", q.top_per_capita_report, sql.TOP_PER_CAPITA_SQL),
    ("trade_balance", q.trade_balance_report, sql.TRADE_BALANCE_SQL),
    ("top_renewables", q.top_renewables_report, sql.TOP_RENEWABLES_SQL),
    ("access_vs_emissions", q.access_vs_emissions_report, sql.ACCESS_VS_EMISSIONS_SQL),
    ("urbanization_vs_energy", q.urbanization_vs_energy_report, sql.URBANIZATION_VS_ENERGY_SQL),
    ("change_since_1990", q.change_since_1990_report, sql.CHANGE_SINCE_1990_SQL),
    ("top_fossil_dependent", q.top_fossil_dependent_report, sql.TOP_FOSSIL_DEPENDENT_SQL),
    ("biggest_yoy_increases", q.biggest_yoy_increases_report, sql.BIGGEST_YOY_INCREASES_SQL),
    ("rank_movers", q.rank_movers_report, sql.RANK_MOVERS_SQL),
    ("profile_transitions", q.profile_transitions_report, sql.PROFILE_TRANSITIONS_SQL),
    ("profile_counts_by_year", q.profile_counts_by_year_report, sql.PROFILE_COUNTS_BY_YEAR_SQL),
    ("peak_emissions", q.peak_emissions_report, sql.PEAK_EMISSIONS_SQL),
    ("decline_streaks", q.decline_streaks_report, sql.DECLINE_STREAKS_SQL),
    ("decoupling", q.decoupling_report, sql.DECOUPLING_SQL),
    ("trade_gap_leaders", q.trade_gap_leaders_report, sql.TRADE_GAP_LEADERS_SQL),
    ("country_report", q.country_report_table, sql.COUNTRY_REPORT_SQL),
    ("renewables_progress", q.renewables_progress_report, sql.RENEWABLES_PROGRESS_SQL),
    ("emissions_trend_fit", q.emissions_trend_fit_report, sql.EMISSIONS_TREND_FIT_SQL),
    ("subnational_rollup", q.subnational_rollup_report, sql.SUBNATIONAL_ROLLUP_SQL),
    ("cumulative_emissions", q.cumulative_emissions_report, sql.CUMULATIVE_EMISSIONS_SQL),
    ("emission_drivers", q.emission_drivers_report, sql.EMISSION_DRIVERS_SQL),
    ("carried_energy_profile", q.carried_energy_profile_report, sql.CARRIED_ENERGY_PROFILE_SQL),
    ("gini", lambda s, d: q.emissions_concentration_report(s, d).drop("top_tenth_share"), sql.EMISSIONS_GINI_SQL),
]


def test_share_of_the_highest_emitting_tenth(spark):
    # Invented nations: the top tenth of 100 people is AAA's 4 and 6 of BBB's 36.
    rows = [("AAA", 2000, 4.0, 40.0), ("BBB", 2000, 36.0, 36.0), ("CCC", 2000, 60.0, 4.0), ("DDD", 2001, 5.0, 0.0)]
    fact = spark.createDataFrame(rows, "country_code string, reference_year bigint, population double, co2_mt double")
    got = {r["reference_year"]: (r["areas"], r["top_tenth_share"]) for r in q.emissions_concentration(fact).collect()}
    assert got == {2000: (3, pytest.approx(46 / 80)), 2001: (1, None)}


@pytest.mark.parametrize("name,job,statement", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_question_matches_sql(spark, request, which, name, job, statement):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), statement, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_rank_within_bound(spark, request, which):
    base = request.getfixturevalue(which)
    fact = Panel.from_tables(spark, base).fct_emissions
    approx = q.approx_per_capita_rank(fact)
    w = Window.partitionBy("reference_year").orderBy(F.col("co2_per_capita_t").desc())
    exact = approx.withColumn("exact", F.rank().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("reference_year"))
    )
    worst = exact.where(
        F.abs(F.col("approx_rank") - F.col("exact")) > F.col("n") * 0.01 + 1
    ).count()
    assert worst == 0
    assert approx.count() == fact.count()


def test_approx_rank_handles_ties_and_nulls(spark):
    # Made-up values: one hot value shared by most rows, a NULL, and a spread tail.
    rows = [(1, 5.0)] * 300 + [(1, float(i)) for i in range(100)] + [(1, None), (2, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    out = approx_rank_desc(df, "g", "v", "r")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    checked = out.where(F.col("v").isNotNull()).withColumn("exact", F.rank().over(w))
    n = checked.groupBy("g").count().withColumnRenamed("count", "n")
    bad = checked.join(n, "g").where(F.abs(F.col("r") - F.col("exact")) > F.col("n") * 0.01 + 1).count()
    assert bad == 0
    assert out.where(F.col("v").isNull() & F.col("r").isNotNull()).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_bound(spark, request, which):
    base = request.getfixturevalue(which)
    fact = Panel.from_tables(spark, base).fct_emissions
    got = {r["reference_year"]: r for r in q.approx_co2_quantiles(fact).collect()}
    values = (
        fact.select("reference_year", (F.col("co2_mt") * 1e6 / F.col("population")).alias("v"))
        .groupBy("reference_year")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    for row in values:
        vs = row["vs"]
        n = len(vs)
        res = got[row["reference_year"]]
        assert res["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == res[col]]
            assert positions, f"{col} is not a value of the set"
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n + 1
