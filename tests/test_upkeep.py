"""Jobs that keep a warehouse current over many days. All values are invented."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carbonfold.plans import models
from carbonfold.plans.loads import LoadRefused
from carbonfold.plans.panel import Clock, Panel
from carbonfold.plans.publish import publish_relations
from carbonfold.plans.quarantine import refresh_with_quarantine
from carbonfold.plans.refresh import Warehouse
from carbonfold.plans.updates import publish_updated_fact, update_fact
from carbonfold.sinks.writers import read_current
from carbonfold.sources.csv import read_emissions_csv
from tests.test_daily_runs import CLEAN, INDICATORS
from tests.test_golden import RUN, indicator_frame, landing_frame

LATE = [
    ("BBB", "1991", "50", "500", "44", "10", "10", "10", "1", "50"),
    ("CCC", "1990", "10", "100", "5", "1", "1", "1", "1", "5"),
]


def landed(df, hours):
    return df.withColumn("landed_at", F.lit(RUN + timedelta(hours=hours)))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_quoted_csv_field_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "one file.csv").write_text('iso_code,country,year\nAAA,"A, ""the""\nfirst",1990\nBBB,B,1991\n')
    (tmp_path / "b.csv").write_text("year,more,iso_code,country\n1992,x,CCC, Ç \n")
    rows = {(r["iso_code"], r["country"], r["year"]) for r in read_emissions_csv(spark, str(tmp_path)).collect()}
    assert rows == {("AAA", 'A, "the"\nfirst', "1990"), ("BBB", "B", "1991"), ("CCC", " Ç ", "1992")}


def test_missing_tokens_of_text_columns_become_null(spark):
    landing = landing_frame(spark, CLEAN[:1]).withColumns({"country": F.lit("N/A"), "subdivision": F.lit(" NA")})
    row = models.emissions_rows(landing, RUN).first()
    assert (row["country"], row["subdivision"]) == (None, " NA")


def test_published_relations_are_found_by_other_sessions(spark, tmp_path):
    raw, indicators = models.emissions_rows(landing_frame(spark, CLEAN), RUN), indicator_frame(spark, INDICATORS)
    for root, lines, target in (("p", raw.limit(1), "prod"), ("a", raw.limit(1), "test"), ("b", raw, "test")):
        out = publish_relations(spark, lines, indicators, Warehouse(str(tmp_path / root), target), Clock.at(RUN))
    counts = {(r["schema_name"], r["relation"]): (r["kind"], r["row_count"]) for r in out.collect()}
    assert len(counts) == 8
    assert counts["dev_staging", "stg_emissions"] == ("view", 3)
    other = spark.newSession()
    for (schema, name), (_, n) in counts.items():
        assert other.table(f"{schema}.{name}").count() == n
    assert other.table("marts.fct_emissions").count() == 1


def test_the_updated_fact_equals_a_rebuilt_one(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    before = indicator_frame(spark, INDICATORS)
    after = indicator_frame(spark, [("AAA", 1990, 10.0, 100.0), *INDICATORS[1:]])
    lines = landed(landing_frame(spark, CLEAN), -1).unionByName(landed(landing_frame(spark, [*LATE, CLEAN[1]]), 1))
    changes = update_fact(spark, lines, before, after, wh, RUN, RUN + timedelta(hours=2)).collect()
    got = {(r["country_code"], r["reference_year"]): tuple(r)[3:] for r in changes}
    assert got == {  # AAA 1991 only gained a copy
        ("AAA", 1990): ("changed", 100.0, 100.0, "high_renewable", "fossil_dependent"),
        ("BBB", 1991): ("added", None, 44.0, None, "fossil_dependent"),
        ("CCC", 1990): ("added", None, 5.0, None, "fossil_dependent"),
    }
    rebuilt = Panel(models.emissions_rows(lines, RUN), after, Clock.at(RUN)).fct_emissions
    fact = read_current(spark, wh.table_root("marts", "fct_emissions"))
    assert same(fact.drop("updated_at"), rebuilt.drop("updated_at"))


def test_dirty_rows_are_held_back_and_the_rest_is_published(spark, tmp_path):
    dirty = [
        ("AAA", "1992", "100", "12x", "100", "50", "25", "25", "1", "120"),  # malformed
        ("BBB", "1991", "50", "500", "1", "9", "9", "9", "1", "50"),  # fossil share above its range
        ("CCC", "1990", "10", "100", "5", "1", "1", "1", "1", "5"),
        ("CCC", "1990", "10", "100", "6", "1", "1", "1", "1", "5"),  # contradicts the line before
        ("BBB", "1992", "50", "500", "42", "10", "10", "10", "1", "50"),
    ]
    wh = Warehouse(str(tmp_path / "wh"))
    lines = landing_frame(spark, [*CLEAN, CLEAN[0], *dirty])
    out = refresh_with_quarantine(spark, lines, indicator_frame(spark, INDICATORS), wh, Clock.at(RUN)).collect()
    got = {(r["country_code"], r["reference_year"]): (r["co2_rank"], r["co2_yoy_change_mt"]) for r in out}
    assert got == {("AAA", 1990): (1, None), ("AAA", 1991): (1, 10.0), ("BBB", 1990): (2, None), ("BBB", 1992): (1, 2.0)}
    assert len(out) == 4
    held = read_current(spark, wh.table_root("quarantine", "keys")).collect()
    assert {(r["country_code"], r["reference_year"]) for r in held} == {("BBB", 1991), ("CCC", 1990)}
    aside = {n: read_current(spark, wh.table_root("quarantine", n)) for n in ("emissions_lines", "stg_emissions", "stg_indicators")}
    (line,) = aside["emissions_lines"].collect()
    assert (line["iso_code"], line["gdp"], line["reason"]) == ("AAA", "12x", "gdp is 12x")
    assert set(lines.columns) < set(aside["emissions_lines"].columns)
    rows = {(r["country_code"], r["co2_mt"]): r["reason"] for r in aside["stg_emissions"].collect()}
    assert set(rows) == {("BBB", 1.0), ("CCC", 5.0), ("CCC", 6.0)}
    assert rows["CCC", 5.0] == "stg_emissions has different rows"


def test_an_updated_fact_reads_no_published_rows_back_to_tell_touched_keys(spark, tmp_path):
    seed, later = indicator_frame(spark, INDICATORS), RUN + timedelta(hours=2)
    lines = landed(landing_frame(spark, CLEAN), -1).unionByName(landed(landing_frame(spark, LATE), 1))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        update = publish_updated_fact(spark, lines, seed, seed, Warehouse(str(tmp_path / "wh")), RUN, later)
        plan = update.replaced._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
