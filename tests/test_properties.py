"""Properties: widening equals chained full joins, partitioning does not change results,
exact ranks survive a hot value, plans stay in the JVM, strict number parsing."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from carbonfold.functions import is_missing_token, is_number_text, strict_double, surrogate_key
from carbonfold.operators.ranking import rank_desc
from carbonfold.plans import loads, questions
from carbonfold.plans.panel import Panel
from carbonfold.schemas import INDICATOR_COLUMNS, MISSING_TOKENS, NUMBER_PATTERN

RUN = datetime(2027, 1, 9, 6, 0, tzinfo=timezone.utc)


def test_widening_equals_chained_full_joins(spark):
    # Invented records: keys present in some indicators only, repeated fetches, a NULL name.
    rows = []
    for i, col in enumerate(INDICATOR_COLUMNS):
        for code in ["AAA", "BBB", "CCC", "DDD"][: 4 - (i % 3)]:
            for year in (2017, 2018):
                rows.append((code, None if code == "DDD" else f"{code} {i}", year, col, float(i * 10 + year % 7), RUN))
                rows.append((code, f"{code} late", year, col, float(i * 10 + year % 5), RUN + timedelta(hours=i)))
    records = spark.createDataFrame(
        rows, "country_code string, country_name string, year bigint, indicator_column string, value double, fetched_at timestamp"
    )
    wide = loads.widen_batch(records, RUN)
    winners = loads.winning_records(records)
    joined = None
    for col in INDICATOR_COLUMNS:
        part = winners.where(F.col("indicator_column") == col).select(
            "country_code", "year", F.col("value").alias(col),
            *([F.col("country_name")] if col == "renewable_energy_pct" else []),
        )
        joined = part if joined is None else joined.join(part, ["country_code", "year"], "full")
    chained = joined.select(
        "country_code", "country_name", "year", *INDICATOR_COLUMNS, F.lit(RUN).cast("timestamp").alias("_ingested_at")
    )
    assert wide.exceptAll(chained).count() == 0 and chained.exceptAll(wide).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = questions.top_emitters(Panel.from_tables(spark, sf0001).fct_emissions).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = questions.top_emitters(Panel.from_tables(spark, sf0001).fct_emissions).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(a, key=key) == sorted(b, key=key)


def test_counting_rank_with_a_hot_value(spark):
    # Invented values: one value repeated by a third of the rows, NULLs and a spread tail.
    rows = [(2020, 0.0)] * 400 + [(2020, float(i % 97)) for i in range(800)] + [(2020, None)] * 5 + [(2021, 1.0)]
    df = spark.createDataFrame(rows, "year bigint, v double")
    by_value = Window.partitionBy("year").orderBy(F.col("v").desc_nulls_last())
    by_window = df.withColumn("r", F.rank().over(by_value).cast("long"))
    by_counting = rank_desc(df, "year", [("v", "r")])
    assert by_window.exceptAll(by_counting).count() == 0 and by_counting.exceptAll(by_window).count() == 0
    nulls = {r["r"] for r in by_counting.where(F.col("v").isNull()).collect()}
    assert nulls == {1201}


def test_plans_stay_in_the_jvm(spark, sf0001):
    panel = Panel.from_tables(spark, sf0001)
    for df in [panel.fct_ranking, panel.fct_trend, panel.dim_country, questions.top_renewables(panel.country_profile)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "windowspecdefinition(specifiedwindowframe" not in line


@settings(max_examples=200, deadline=None)
@given(st.one_of(
    st.from_regex(NUMBER_PATTERN, fullmatch=True),
    st.text(alphabet="0123456789+-.eE xNa/", max_size=8),
    st.sampled_from(list(MISSING_TOKENS) + [" 12", "Na", "1d", "Infinity", "0x1A", "1.", ".5", "-.5e-3"]),
))
def test_number_text_matches_a_plain_reference(text):
    expected = bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text))
    assert (re.search(NUMBER_PATTERN, text) is not None) == expected


def test_strict_parsing_in_spark(spark):
    # Invented field texts, valid and not.
    ok = ["1", "-2.5", "1e3", "123.0", "+.5", "7.", "NA", "", "NaN", "#N/A"]
    df = spark.createDataFrame([(t,) for t in ok], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", strict_double("t", "t").alias("d")).collect()}
    assert got["1e3"] == 1000.0 and got["123.0"] == 123.0 and got["7."] == 7.0 and got["+.5"] == 0.5
    assert all(got[t] is None for t in ["NA", "", "NaN", "#N/A"])
    flags = df.select(is_number_text("t").alias("n"), is_missing_token("t").alias("m")).collect()
    assert all(r["n"] or r["m"] for r in flags)


def test_surrogate_key_is_md5_of_parts(spark):
    df = spark.createDataFrame([("AAA", 1990), ("ZZ.1.2_1", 2024), (None, 2000)], "c string, y bigint")
    got = [r[0] for r in df.select(surrogate_key("c", "y")).collect()]
    want = [
        hashlib.md5(b"AAA-1990").hexdigest(),
        hashlib.md5(b"ZZ.1.2_1-2024").hexdigest(),
        hashlib.md5(b"_dbt_utils_surrogate_key_null_-2000").hexdigest(),
    ]
    assert got == want


def test_windows_are_partitioned(spark, sf0001):
    w = Window.partitionBy("country_code").orderBy("reference_year")
    df = Panel.from_tables(spark, sf0001).fct_emissions.withColumn("n", F.row_number().over(w))
    assert "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()


def test_clock_and_days_ignore_the_session_time_zone(spark, sf001):
    from carbonfold.plans.panel import run_clock
    from carbonfold.session import utc_date

    utc_clock = run_clock(spark, sf001)
    df = spark.createDataFrame([(datetime(2027, 1, 9, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert run_clock(spark, sf001) == utc_clock
        assert str(df.select(utc_date("ts")).collect()[0][0]) == "2027-01-09"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trend_copies_expand_in_chunks(spark):
    from carbonfold.plans.models import trend_rows

    # Invented fact rows: one key copied many times, next to ordinary years.
    base = [("k1", "AAA", "A", 1990, 10.0, 0.5, 1.0, "x", RUN)]
    hot = [("k2", "AAA", "A", 1991, 12.0, None, 1.0, "x", RUN)] * 250
    tail = [("k3", "AAA", "A", 1993, 0.0, 0.2, 2.0, "y", RUN), ("k4", "AAA", "A", 1994, 3.0, 0.1, 2.0, "y", RUN)]
    cols = "emission_id string, country_code string, country_name string, reference_year bigint, co2_mt double, fossil_share double, gdp_per_capita_usd double, energy_profile string, updated_at timestamp"
    fact = spark.createDataFrame(base + hot + tail, cols)
    small = trend_rows(fact, copy_chunk=7)
    large = trend_rows(fact, copy_chunk=100_000)
    assert small.count() == large.count() == 253
    assert small.exceptAll(large).count() == 0
    got = small.groupBy("reference_year", "co2_yoy_change_mt").count().collect()
    counts = {(r[0], r[1]): r[2] for r in got}
    assert counts[(1991, 2.0)] == 1 and counts[(1991, 0.0)] == 249
    assert counts[(1994, 3.0)] == 1 and counts[(1990, None)] == 1
    pct = {r["reference_year"]: r["co2_yoy_change_pct"] for r in small.where("co2_yoy_change_mt <> 0 OR reference_year = 1994").collect()}
    assert pct[1994] is None  # previous total is 0


def test_the_trend_shuffles_only_rows_with_many_copies_for_their_expansion(spark):
    from carbonfold.plans.models import TREND_COLUMNS, trend_rows

    # Invented fact rows of one area.
    rows = [("k", "AAA", "A", 1990 + i, float(i), 0.5, 1.0, "x", RUN) for i in range(5)]
    types = ["string", "string", "string", "bigint", "double", "double", "double", "string", "timestamp"]
    fact = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(TREND_COLUMNS, types, strict=True)))
    trend = trend_rows(fact)
    plan = trend._jdf.queryExecution().optimizedPlan().toString()
    (dealt,) = [part for part in plan.split("RepartitionByExpression")[1:]]
    assert "_copies" in dealt and "> 100000" in dealt
    ids = {r.emission_id for r in trend.collect()}
    assert ids == {hashlib.md5(f"AAA-{1990 + i}".encode()).hexdigest() for i in range(5)}
