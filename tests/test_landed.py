"""Typed tables are written once per landing, read by column, and joined without a shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from carbonfold.functions import are_numbers_or_missing, is_missing_token, is_number_text
from carbonfold.operators.filters import incremental_window
from carbonfold.operators.ranges import RANGE, in_ranges, previous_over_ranges
from carbonfold.operators.ranking import rank_desc
from carbonfold.operators.windows import with_previous
from carbonfold.plans import catalog, panel, quality, questions
from carbonfold.plans.landed import FileState, bucketed, bucketed_in_place
from carbonfold.plans.publish import publish_panel
from carbonfold.plans.refresh import Warehouse
from carbonfold.sinks.writers import bucketed_table, clustered_table
from carbonfold.sources.pages import page_records, parse_pages
from tests.test_daily_runs import CLEAN, INDICATORS
from tests.test_golden import RUN, indicator_frame, landing_frame
from tests.test_ingest import page_row, pages_frame


@pytest.fixture
def folder(spark, tmp_path):
    """A function that lands the given emissions lines, with indicators, in one folder."""
    indicator_frame(spark, INDICATORS).write.parquet(f"{tmp_path}/indicators_landed.parquet")

    def land(rows):
        landing_frame(spark, rows).write.mode("append").parquet(f"{tmp_path}/co2_landing.parquet")
        return str(tmp_path)

    return land


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_report_reads_only_its_columns(spark, folder):
    plan = physical(questions.trade_balance_report(spark, folder(CLEAN)))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "consumption_co2:double" in read and "gas_co2" not in read and "methane" not in read
    assert "IsNotNull(consumption_co2)" in plan


def test_the_typed_table_follows_the_landing(spark, folder):
    first = panel.stg_emissions_table(spark, folder(CLEAN))
    assert first.count() == len(CLEAN)
    again = panel.stg_emissions_table(spark, folder(CLEAN[:1]))
    assert again.count() == len(CLEAN) + 1 and first.inputFiles() != again.inputFiles()
    assert panel.raw_emissions_table(spark, folder([])).count() == len(CLEAN) + 1


def test_a_malformed_field_fails_what_is_built_on_emissions_only(spark, folder):
    base = folder([*CLEAN, ("AAA", "1992", "100", "12x", "100", "50", "25", "25", "1", "120")])
    assert panel.stg_indicators_table(spark, base).count() == len(INDICATORS)
    assert quality.indicator_coverage_table(spark, base).count() > 0
    assert questions.renewables_progress_report(spark, base).count() > 0
    for job in (questions.trade_balance_report, panel.country_profile_table, questions.top_emitters_report):
        with pytest.raises(Exception, match="malformed number in field gdp"):
            job(spark, base).collect()


def test_the_fact_joins_without_a_shuffle(spark, folder):
    base = folder(CLEAN)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(panel.Panel.from_tables(spark, base).fct_emissions)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_a_larger_table_is_written_by_more_tasks_not_larger_ones(spark, tmp_path):
    assert FileState(100, 0).buckets == 1 and FileState(100_000_000, 0).buckets == 400
    frequent = F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))
    bucketed_table(spark.range(6000).withColumn("k", frequent), f"{tmp_path}/t", "written_by_many", ["k"], 3, parts=4)
    files = spark.table("written_by_many").groupBy(F.input_file_name()).count().collect()
    assert len(files) == 12 and max(r["count"] for r in files) < 1200 and sum(r["count"] for r in files) == 6000


def test_lines_of_several_files_are_found_without_shuffling_their_text(spark):
    lines = [("f1", "a", "b"), ("f1", "a", "b"), ("f1", "ab", ""), ("f1", None, "x"), ("f2", "a", "b"), ("f2", "", "x"), ("f2", "a", "1:b")]
    schema = "source_file string, line_no long, landed_at timestamp, wide string, other string"
    landing = spark.createDataFrame([(f, i, RUN, a, b) for i, (f, a, b) in enumerate(lines)], schema)
    report = quality.landing_overlap(landing)
    got = {r.source_file: (r.lines, r.lines_in_other_files, r.distinct_lines) for r in report.collect()}
    assert got == {"f1": (4, 2, 3), "f2": (3, 1, 3)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "struct" not in plan


def hot_rows(spark):
    """Invented rows: one group holds nearly all of them, a third with one value, some NULL."""
    rows = [("a", i, None if i % 11 == 0 else float(i % 3 and i % 50)) for i in range(4000)] + [("b", 1, 2.0), ("c", 1, None)]
    return spark.createDataFrame(rows, "g string, i int, v double").repartition(5)


def test_the_previous_row_over_ranges_equals_the_window(spark):
    df = hot_rows(spark)
    columns = {"before": "v", "i_before": "i"}
    plain = with_previous(df, "g", [F.col("v").asc_nulls_first(), F.col("i")], columns)
    ranged = previous_over_ranges(df, "g", ["v", "i"], columns)
    assert plain.exceptAll(ranged).isEmpty() and ranged.exceptAll(plain).isEmpty()


def test_one_large_group_spreads_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(hot_rows(spark), ["g"], [F.col("i")]).groupBy(RANGE).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 1000


@pytest.mark.parametrize("partitions", ["3", "700"])
def test_ranks_do_not_depend_on_the_number_of_partitions(spark, partitions):
    df = hot_rows(spark)
    want = df.groupBy("g", "v").count().collect()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {(r.g, r.v): r.r for r in rank_desc(df, "g", [("v", "r")]).select("g", "v", "r").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g, v, _ in want:
        above = sum(n for h, w, n in want if h == g and w is not None and (v is None or w > v))
        assert got[g, v] == above + 1


def test_nothing_is_taken_once_the_watermark_has_reached_last_year(spark):
    years = spark.range(2020, 2030).withColumnRenamed("id", "year")
    assert incremental_window(years, 2026, 2027).count() == 0
    assert [r.year for r in incremental_window(years, 2024, 2027).orderBy("year").collect()] == [2025, 2026, 2027]


def test_a_body_is_one_whole_json_value(spark):
    body = '[{"pages": 1}, [{"countryiso3code": "AAA", "date": "1990", "value": 1}]]'
    bodies = [body + end for end in ("", " \n", "]", "]]", "}", ", 1", "],[1", " x", "[]")]
    pages = pages_frame(spark, [page_row(i, 1, "EG.FEC.RNEW.ZS", b) for i, b in enumerate(bodies)])
    assert [r._invalid for r in parse_pages(pages).select("body", "_invalid").collect()] == [False, False] + [True] * 7
    assert page_records(pages).count() == 2


def test_a_ranking_moves_its_rows_once_per_value(spark):
    df = spark.range(300).selectExpr("id % 3 as g", "double(id % 7) as v", "double(id) as w", "uuid() as wide").checkpoint()
    plan = physical(rank_desc(df, "g", [("v", "rv"), ("w", "rw")]))
    assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" not in plan


def test_columns_that_follow_from_others_are_computed_after_the_shuffle(spark, tmp_path):
    df = spark.range(100).selectExpr("id % 10 as k", "id", "id * 2 as twice")
    derived = {"twice": F.when(F.spark_partition_id() >= 0, F.col("id") * 2 + 1)}  # told apart by the 1
    clustered_table(df, str(tmp_path / "t"), ["k"], derived=derived)
    table = spark.read.parquet(str(tmp_path / "t"))
    assert table.columns == df.columns and table.where("twice = id * 2 + 1").count() == 100


def test_relations_are_published_from_the_tables_that_join_without_a_shuffle(spark, folder, tmp_path):
    layers = panel.Panel.from_tables(spark, folder(CLEAN))
    counts = {r.relation: r.row_count for r in publish_panel(spark, layers, Warehouse(f"{tmp_path}/wh", "landed")).collect()}
    assert len(counts) == 8 and counts["fct_emissions"] == counts["fct_trend"] == counts["fct_ranking"] == len(CLEAN)
    assert all("/wh/marts/fct_emissions/" in f for f in layers.fct_emissions.inputFiles())
    assert not any("/wh/" in f for f in layers.country_profile.inputFiles() + layers.emissions_by_source.inputFiles())


def test_what_is_kept_of_a_bucketed_table_is_saved_and_joined_without_a_shuffle(spark, tmp_path):
    rows = spark.range(60).selectExpr("id % 20 as k", "id % 20 * 2 as v")
    staged, held = bucketed(rows, "staged", ["k"], 600_000), bucketed(spark.range(5).toDF("k"), "held", ["k"], 600_000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rest = staged.join(held, "k", "left_anti").distinct()
        kept = bucketed_in_place(rest, f"{tmp_path}/kept", ["k"], 600_000)
        plans = physical(rest) + physical(kept.join(staged, "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans.count("SortMergeJoin") == 2 and "Exchange" not in plans
    assert sorted(kept.collect()) == [(k, 2 * k) for k in range(5, 20)]
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 15


def test_a_job_that_reads_the_lines_once_saves_none_of_them(spark, folder):
    base = folder(CLEAN)
    gaps = catalog.trade_gap_rows(spark, base)
    assert all("/co2_landing.parquet/" in f for f in gaps.inputFiles()) and gaps.count() == len(CLEAN)
    saved = panel.stg_emissions_table(spark, base)
    again = catalog.trade_gap_rows(spark, base)
    assert again.inputFiles() == saved.inputFiles() and sorted(again.collect()) == sorted(gaps.collect())


@pytest.mark.parametrize("gdp,year,message", [("12x", "1992", "number in field gdp: 12x"), ("1\x1f2", "1992", "number in field gdp"), ("5", "1992.5", "not a whole number"), ("5", "1925e-1", "not a whole number")])
def test_a_malformed_field_that_a_job_does_not_read_fails_it_too(spark, folder, gdp, year, message):
    base = folder([*CLEAN, ("AAA", year, "100", gdp, "100", "50", "25", "25", "1", "120")])  # made up
    with pytest.raises(Exception, match=message):
        catalog.trade_gap_rows(spark, base).collect()


def test_all_fields_are_tested_in_one_match(spark):
    texts = ["1", "-1.5e3", ".5", "5.", "NaN", "", None, "<NA>", " 1", "1 ", "1f", "0x1p3", "Infinity", "1\n", "NAN", "1\x1f", "\x1f", "1,5", "+"]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    each = (is_number_text("a") | is_missing_token("a")) & (is_number_text("b") | is_missing_token("b"))
    assert df.where(are_numbers_or_missing("a", "b") != each).isEmpty() and df.where(each).count() == 64


def test_only_what_staging_reads_is_saved_for_it(spark, folder):
    base = folder([*CLEAN, ("AAA", "1950", "100", "5", "100", "50", "25", "25", "1", "120")])
    saved = spark.read.parquet(*panel.stg_emissions_table(spark, base).inputFiles())
    assert saved.count() == len(CLEAN) and "cement_co2" not in saved.columns
