"""The daily run over several days, and rules that only unusual inputs show. All values are invented."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from carbonfold.functions import pearson_correlation, regression_slope
from carbonfold.plans import loads, models, quality, questions
from carbonfold.plans.panel import Clock, Panel
from carbonfold.plans.refresh import Warehouse, daily_refresh, published_tables, refresh_marts
from carbonfold.sinks.writers import clustered_table
from carbonfold.sources.csv import read_emissions_csv
from carbonfold.sources.pages import page_quarantine
from tests.test_golden import RUN, indicator_frame, landing_frame
from tests.test_ingest import body, page_row, pages_frame, record

CLEAN = [
    ("AAA", "1990", "100", "2000", "100", "50", "25", "25", "1", "120"),
    ("AAA", "1991", "100", "2000", "110", "50", "25", "25", "1", "120"),
    ("BBB", "1990", "50", "500", "40", "10", "10", "10", "1", "50"),
]
INDICATORS = [("AAA", 1990, 50.0, 100.0), ("BBB", 1990, 20.0, 80.0)]


def one_page(spark, year):
    return pages_frame(spark, [page_row(1, 1, "EG.FEC.RNEW.ZS", body([record("AAA", "A", year, 33.0)]))])


def refresh(spark, wh, rows, day, year=1992):
    clock = Clock.at(RUN + timedelta(days=day))
    args = landing_frame(spark, rows), indicator_frame(spark, INDICATORS), one_page(spark, year), wh, clock
    return {r["step"]: r["status"] for r in daily_refresh(spark, *args).collect()}


def test_marts_are_published_for_clean_input(spark, tmp_path):
    clock = Clock.at(RUN)
    raw = models.emissions_rows(landing_frame(spark, CLEAN), RUN)
    indicators = indicator_frame(spark, INDICATORS)
    wh = Warehouse(str(tmp_path / "wh"))
    report = refresh_marts(spark, raw, indicators, wh, clock).collect()
    assert {r["status"] for r in report} == {"pass"}
    tables, panel = published_tables(spark, wh), Panel(raw, indicators, clock)
    for name in ("fct_emissions", "fct_trend", "fct_ranking", "dim_country"):
        want, got = getattr(panel, name), tables[name]
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_every_day_is_a_run_of_its_own(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    assert set(refresh(spark, wh, CLEAN, day=0).values()) == {"done"}
    more = [*CLEAN, ("BBB", "1991", "50", "500", "44", "10", "10", "10", "1", "50")]
    assert set(refresh(spark, wh, more, day=1, year=1993).values()) == {"done"}
    tables = published_tables(spark, wh)
    assert tables["fct_emissions"].count() == 4
    # The second load started from what the first one left.
    assert {1992, 1993} <= {r["reference_year"] for r in tables["stg_indicators"].collect()}

    broken = [*more, ("CCC", "1991", "10", "5", "1", "9", "9", "9", "1", "1")]
    assert "failed" in refresh(spark, wh, broken, day=2).values()
    assert published_tables(spark, wh)["fct_emissions"].count() == 4
    mended = [*more, ("CCC", "1991", "10", "5", "9", "3", "3", "3", "1", "1")]
    assert set(refresh(spark, wh, mended, day=3).values()) == {"done"}
    assert published_tables(spark, wh)["fct_emissions"].count() == 5


def test_columns_of_each_csv_file_are_found_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="carbonfold-test-")
    for name, text in {
        "a.csv": "iso_code,country,year,co2,population\nAAA,A,1990,1.5,777\n",
        "b.csv": "population,co2,year,country,iso_code\n888,2.5,1991,B,BBB\n",
    }.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    rows = {r["iso_code"]: (r["co2"], r["population"]) for r in read_emissions_csv(spark, folder).collect()}
    assert rows == {"AAA": ("1.5", "777"), "BBB": ("2.5", "888")}


def test_a_constant_column_has_no_correlation_and_no_slope(spark):
    df = spark.range(33).repartition(7).select(F.lit(100.1).alias("x"), (F.col("id") * 0.37).alias("y"))
    got = df.agg(pearson_correlation("x", "y"), pearson_correlation("y", "x"), regression_slope("x", "y")).first()
    assert tuple(got) == (None, None, None)


def test_a_malformed_field_fails_whatever_is_built_on_staging(spark, tmp_path):
    rows = [("AAA", "1990", "100", "12x", "100", "1", "1", "1", "1", "1"), *CLEAN]
    landing_frame(spark, rows).write.parquet(str(tmp_path / "co2_landing.parquet"))
    indicator_frame(spark, INDICATORS).write.parquet(str(tmp_path / "indicators_landed.parquet"))
    one_page(spark, 1992).write.parquet(str(tmp_path / "indicator_pages.parquet"))
    with pytest.raises(Exception, match="malformed number in field gdp"):
        questions.trade_balance_report(spark, str(tmp_path)).collect()
    report = {r["load"]: r["rows_after"] for r in loads.load_report_table(spark, str(tmp_path)).collect()}
    assert report["emissions"] is None and report["indicators"] is not None


def test_a_number_ends_with_its_text(spark):
    row = ("AAA", "1990", "12\n", *[None] * 7)
    with pytest.raises(Exception, match="malformed number in field population"):
        models.emissions_rows(landing_frame(spark, [row]), RUN).collect()


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('[{"page":1},[]] trailing', "invalid_json"),
        ('[{"page":1},[]], 2', "invalid_json"),
        ("", "invalid_json"),
        ('[{"page":1,"page":2},[{"a":1}]]', None),
        ('[{"page":1},{}]', None),
        ('[{"page":1},"text"]', None),
        ('[{"page":1},null]', "no_records"),
        ('[{"page":1}]', "no_records"),
        ("7", "no_records"),
    ],
)
def test_reasons_to_reject_a_page(spark, text, reason):
    got = page_quarantine(pages_frame(spark, [page_row(1, 1, "EG.FEC.RNEW.ZS", text)])).collect()
    assert [r["reason"] for r in got] == [reason] * (reason is not None)


def test_an_up_to_date_table_needs_no_page(spark, tmp_path):
    invalid = pages_frame(spark, [page_row(1, 1, "EG.FEC.RNEW.ZS", "<html>")])
    done = loads.load_indicators(spark, indicator_frame(spark, INDICATORS), invalid, str(tmp_path / "t"), 1991, RUN)
    assert (done.rows_kept, done.rows_after) == (0, 2)


def test_records_of_other_indicators_make_no_row(spark):
    pages = pages_frame(spark, [page_row(1, 1, "SOME.OTHER", body([record("AAA", "A", 1990, 1.0)]))])
    assert loads.indicator_batch(pages, loads.LoadWindow(1989, 1995), RUN).count() == 0


def test_clustered_tables_are_sorted_and_whole(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v")).repartition(5)
    clustered_table(df, str(tmp_path / "t"), ["k"])
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.exceptAll(df).isEmpty() and back.count() == 2000
    by_file = back.select("k", F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"))
    keys: dict[str, list[int]] = {}
    for r in by_file.orderBy("i").collect():
        keys.setdefault(r["f"], []).append(r["k"])
    assert all(own == sorted(own) for own in keys.values())


def test_a_lookup_by_id_skips_row_groups(spark, tmp_path):
    ids = spark.range(40_000).select(F.col("id").alias("k"), F.md5(F.col("id").cast("string")).alias("emission_id"))
    wanted = "4e732ced3463d06de0ca9a15b6153677"  # MD5 of "26"
    read = {}
    spark.conf.set("parquet.block.size", "65536")
    try:
        clustered_table(ids, str(tmp_path / "plain"), ["k"])
        clustered_table(ids, str(tmp_path / "open"), ["k"], lookup=["emission_id"])
    finally:
        spark.conf.unset("parquet.block.size")
    for name in ("plain", "open"):
        found = spark.read.parquet(str(tmp_path / name)).where(F.col("emission_id") == wanted)
        plan = found._jdf.queryExecution().executedPlan()
        assert [row["k"] for row in found.collect()] == [26]
        read[name] = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read["plain"] == 40_000
    assert read["open"] < 10_000


def test_spikes_are_compared_with_the_years_next_to_them(spark):
    totals = [("A", 1990, 1.0), ("A", 1991, 900.0), ("A", 1993, 1.0), ("B", 1990, 2.0), ("B", 1995, 2000.0)]
    df = spark.createDataFrame(totals, "country_code string, reference_year bigint, co2_mt double")
    assert [(r["country_code"], r["reference_year"]) for r in quality.unit_spikes(df).collect()] == [("A", 1991)]


def test_repeated_lines_of_an_area_count_once(spark):
    rows = [("AAA.1_1", 1990, 2.0), ("AAA.1_1", 1990, 2.0), ("AAA.2_1", 1990, 3.0), ("AAA", 1990, 10.0)]
    df = spark.createDataFrame(rows, "country_code string, reference_year bigint, co2_mt double")
    got = questions.subnational_rollup(df).first()
    assert (got["areas"], got["subnational_co2_mt"]) == (2, 5.0)
