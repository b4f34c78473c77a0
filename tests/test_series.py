"""Merged files, series without gaps, indicator versions and updated marts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carbonfold.plans import models, series, series_sql
from carbonfold.plans.panel import Clock, Panel
from carbonfold.plans.refresh import Warehouse
from carbonfold.plans.updates import figure_changes, update_marts
from carbonfold.schemas import LANDING_META
from carbonfold.sinks.writers import read_current
from tests.helpers import assert_matches_sql
from tests.test_daily_runs import CLEAN, INDICATORS
from tests.test_golden import RUN, indicator_frame, landing_frame
from tests.test_upkeep import LATE, landed, same

JOBS = [
    ("merge", series.merge_emissions_files_table, series_sql.MERGE_EMISSIONS_FILES_SQL),
    ("gap_free", series.gap_free_emissions_report, series_sql.GAP_FREE_EMISSIONS_SQL),
    ("history", series.indicator_history_table, series_sql.INDICATOR_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), sql, base)


def test_a_truncated_correction_hides_nothing(spark):
    old, new, cut = (
        ("AAA", "1990", "100", "1000", co2, "50", gas, "25", "1", "120") for co2, gas in (("9", "7"), ("10", "7.0"), (None, None))
    )
    frames = [landed(landing_frame(spark, [row]), hours) for row, hours in ((old, -2), (new, -1), (cut, 0))]
    lines = frames[0].unionByName(frames[1]).unionByName(frames[2])
    (row,) = series.merge_emissions_files(models.typed_lines(lines, LANDING_META), RUN).collect()
    assert (row["co2"], row["oil_co2"], row["line_count"], row["conflicts"]) == (10.0, 7.0, 3, 1)


def test_updated_marts_equal_rebuilt_ones(spark, tmp_path):
    wh, later = Warehouse(str(tmp_path / "wh")), RUN + timedelta(hours=2)
    before = indicator_frame(spark, INDICATORS)
    after = indicator_frame(spark, [("AAA", 1990, 10.0, 100.0), *INDICATORS[1:]])
    old = landed(landing_frame(spark, CLEAN), -1)
    lines = old.unionByName(landed(landing_frame(spark, [*LATE, CLEAN[1]]), 1))
    moved = update_marts(spark, lines, before, after, wh, RUN, later).collect()

    was = Panel(models.emissions_rows(old, RUN), before, Clock.at(RUN))
    now = Panel(models.emissions_rows(lines, later), after, Clock.at(later))
    for name in ("fct_emissions", "fct_trend", "fct_ranking", "dim_country"):
        mart = read_current(spark, wh.table_root("marts", name))
        assert same(mart.drop("updated_at"), getattr(now, name).drop("updated_at")), name
    assert {tuple(r) for r in moved} == {tuple(r) for r in figure_changes(was.fct_ranking, now.fct_ranking).collect()}
    assert {(r["country_code"], r["reference_year"], r["change"]) for r in moved} >= {
        ("BBB", 1991, "added"),
        ("CCC", 1990, "added"),
        ("AAA", 1990, "changed"),
    }


def test_one_late_line_rebuilds_one_area_and_one_year(spark, tmp_path):
    wh, later = Warehouse(str(tmp_path / "wh")), RUN + timedelta(hours=2)
    seed = indicator_frame(spark, INDICATORS)
    lines = landed(landing_frame(spark, CLEAN), -1).unionByName(landed(landing_frame(spark, CLEAN[:1]), 1))
    update_marts(spark, lines, seed, seed, wh, RUN, later)
    code, year = CLEAN[0][0], int(CLEAN[0][1])
    ranking = read_current(spark, wh.table_root("marts", "fct_ranking")).where(F.col("updated_at") == F.lit(later))
    trend = read_current(spark, wh.table_root("marts", "fct_trend")).where(F.col("updated_at") == F.lit(later))
    assert {r["reference_year"] for r in ranking.collect()} == {year}
    assert {r["country_code"] for r in trend.collect()} == {code}
