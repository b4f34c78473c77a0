"""Golden panel: small invented rows with NULLs, zeros, ties, year gaps and pseudo codes."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from carbonfold.plans import models
from carbonfold.plans.panel import Clock, Panel
from carbonfold.plans.quality import (
    INTERMEDIATE_CHECKS,
    MART_CHECKS,
    STAGING_CHECKS,
    check_layer,
    intermediate_relations,
    mart_relations,
    staging_relations,
)
from carbonfold.schemas import LANDING_SCHEMA, RAW_INDICATORS_SCHEMA

RUN = datetime(2027, 1, 9, 6, 0, tzinfo=timezone.utc)

# (iso_code, year, population, gdp, co2, coal, oil, gas, land_use, consumption); all invented.
EMISSIONS = [
    ("AAA", "1989", "100", "1000", "90", None, None, None, None, None),
    ("AAA", "1990", "100", "2000", "100", "50", "25", "25", "-10", "120"),
    ("AAA", "1991", "100.0", "", "120", "60", "NA", "30", "NaN", ""),
    ("AAA", "1993", "200", "8000", "90", "45", "0", "0", "9", "80"),
    ("BBB", "1990", "50", "500", "100", "10", "10", "10", None, "100"),
    ("BBB", "1991", "50", "500", "0", None, None, None, None, "5"),
    ("BBB", "1992", "50", "750", "40", "20", "20", "10", None, "40"),
    ("BBB", "1993", "50", "1000", None, None, None, None, None, None),
    ("CCC", "1990", "10", "100", "30", None, None, None, None, None),
    ("CCC", "1991", "0", "100", "5", None, None, None, None, None),
    ("DDD", "1990", None, None, "7", None, None, None, None, None),
    (None, "1990", "999", None, "999", None, None, None, None, None),
    ("OWID_XYZ", "1990", "5", None, "1", None, None, None, None, None),
    ("OWIDX", "1990", "5", None, "1", None, None, None, None, None),
]

# (code, year, renewable_energy_pct, electricity_access_pct); all invented.
INDICATORS = [
    ("AAA", 1990, 50.0, 100.0),
    ("AAA", 1991, 20.0, None),
    ("AAA", 1993, 19.9, None),
    ("BBB", 1990, None, 80.0),
    ("BBB", 1993, 75.0, None),
    ("WLD", 1990, 18.0, None),
]


def landing_frame(spark, rows):
    cols = LANDING_SCHEMA.fieldNames()
    out = []
    for i, (code, year, pop, gdp, co2, coal, oil, gas, luc, cons) in enumerate(rows):
        rec = dict.fromkeys(cols)
        rec.update(
            source_file="golden.csv", line_no=i + 2, landed_at=RUN, iso_code=code, country=f"Area {code}",
            year=year, population=pop, gdp=gdp, co2=co2, coal_co2=coal, oil_co2=oil, gas_co2=gas,
            land_use_change_co2=luc, consumption_co2=cons,
        )
        out.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def indicator_frame(spark, rows):
    out = [(c, None, y, r, None, None, a, None, RUN) for c, y, r, a in rows]
    return spark.createDataFrame(out, RAW_INDICATORS_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    clock = Clock.at(RUN)
    raw = models.emissions_rows(landing_frame(spark, EMISSIONS), clock.run_ts)
    return Panel(raw, indicator_frame(spark, INDICATORS), clock)


def by_key(df, *cols):
    return {(r["country_code"], r["reference_year"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_row_counts(golden):
    assert golden.stg_emissions.count() == 10
    assert golden.stg_indicators.count() == 6
    assert golden.country_profile.count() == 8
    assert golden.emissions_by_source.count() == 9
    assert golden.fct_emissions.count() == 7
    assert golden.fct_trend.count() == 7
    assert golden.fct_ranking.count() == 7
    assert golden.dim_country.count() == 3


def test_fact_values(golden):
    got = by_key(
        golden.fct_emissions, "gdp_per_capita_usd", "energy_profile", "fossil_co2_mt", "fossil_share",
        "coal_share", "emissions_trade_gap_mt",
    )
    assert got == {
        ("AAA", 1990): (20.0, "high_renewable", 100.0, 1.0, 0.5, 20.0),
        ("AAA", 1991): (None, "transitioning", 90.0, 0.75, 0.5, -120.0),
        ("AAA", 1993): (40.0, "fossil_dependent", 45.0, 0.5, 0.5, -10.0),
        ("BBB", 1990): (10.0, "fossil_dependent", 30.0, 0.3, 0.1, 0.0),
        ("BBB", 1991): (10.0, "fossil_dependent", 0.0, None, None, 5.0),
        ("BBB", 1992): (15.0, "fossil_dependent", 50.0, 1.25, 0.5, 0.0),
        ("CCC", 1990): (10.0, "fossil_dependent", 0.0, 0.0, None, -30.0),
    }


def test_surrogate_key(golden):
    ids = golden.fct_emissions.where("country_code = 'AAA' AND reference_year = 1990").select("emission_id")
    assert ids.collect()[0][0] == "2d8fd0c5a07ff1ef7acb44cc9f7dde7b"


def _approx(t):
    return tuple(None if v is None else round(v, 9) for v in t)


def test_trend_and_ranking(golden):
    trend = by_key(golden.fct_trend, "co2_yoy_change_mt", "co2_yoy_change_pct", "fossil_share_yoy_change")
    ranks = by_key(golden.fct_ranking, "co2_rank", "co2_per_capita_rank", "fossil_rank")
    expected = {
        ("AAA", 1990): ((None, None, None), (1, 3, 1)),
        ("AAA", 1991): ((20.0, 0.2, -0.25), (1, 1, 1)),
        ("AAA", 1993): ((-30.0, -0.25, -0.25), (1, 1, 1)),
        ("BBB", 1990): ((None, None, None), (1, 2, 2)),
        ("BBB", 1991): ((-100.0, -1.0, None), (2, 2, 2)),
        ("BBB", 1992): ((40.0, None, None), (1, 1, 1)),
        ("CCC", 1990): ((None, None, None), (3, 1, 3)),
    }
    for key, (t, r) in expected.items():
        assert _approx(trend[key]) == t, key
        assert ranks[key] == r, key


def test_ranking_of_ties_and_nulls(golden):
    ranked = models.fct_ranking(golden.fct_emissions, RUN)
    got = by_key(ranked, "co2_rank", "co2_per_capita_rank", "fossil_rank")
    assert got[("BBB", 1991)] == (2, 2, 2)
    assert got[("AAA", 1990)] == (1, 3, 1) and got[("BBB", 1990)] == (1, 2, 2)


def test_dimension(golden):
    got = {
        r["country_key"]: (r["profile_year"], r["gdp_per_capita_usd"], r["energy_profile"])
        for r in golden.dim_country.collect()
    }
    assert got == {
        "AAA": (1993, 40.0, "fossil_dependent"),
        "BBB": (1993, 20.0, "high_renewable"),
        "CCC": (1990, 10.0, "fossil_dependent"),
    }


def test_exactly_one_check_fails(golden):
    reports = [
        check_layer(staging_relations(golden), STAGING_CHECKS),
        check_layer(intermediate_relations(golden), INTERMEDIATE_CHECKS),
        check_layer(mart_relations(golden), MART_CHECKS),
    ]
    rows = [r for rep in reports for r in rep.collect()]
    assert len(rows) == 25
    failing = [(r["model"], r["column_name"], r["check_name"], r["failures"]) for r in rows if r["status"] == "fail"]
    assert failing == [("emissions_by_source", "fossil_share", "accepted_range", 1)]


def test_planted_failures_are_found(spark, golden):
    # Invented bad rows: a NULL code, an out-of-range total and a repeated fact key.
    stg = golden.stg_emissions
    bad = stg.limit(1).withColumn("country_code", F.lit(None).cast("string")).unionByName(
        stg.limit(1).withColumn("co2_mt", F.lit(50000.0))
    )
    planted = Panel(golden.raw_emissions, golden.raw_indicators, golden.clock)
    relations = {"stg_emissions": stg.unionByName(bad), "stg_indicators": planted.stg_indicators}
    report = check_layer(relations, STAGING_CHECKS).collect()
    rows = {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in report}
    assert rows[("stg_emissions", "country_code", "not_null")] == 1
    assert rows[("stg_emissions", "co2_mt", "accepted_range")] == 1
    assert rows[("stg_emissions", "oil_co2_mt", "accepted_range")] == 0
    assert rows[("stg_indicators", "country_code", "not_null")] == 0
    fact = golden.fct_emissions
    doubled = mart_relations(golden, fact.unionByName(fact.limit(2)))
    marts = {(r["model"], r["check_name"]): r["failures"] for r in check_layer(doubled, MART_CHECKS).collect()}
    assert marts[("fct_emissions", "unique")] == 2
    assert marts[("fct_trend", "unique")] == 2
    assert marts[("dim_country", "unique")] == 0
