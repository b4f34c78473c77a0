"""Forecasts beat repeating the last value, keep to their range, and see nothing after their origin."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonfold.plans.forecast import backtest, forecast_emissions
from carbonfold.plans.panel import Panel


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_on_whole_tables(spark, request, which):
    fact = Panel.from_tables(spark, request.getfixturevalue(which)).fct_emissions
    out = forecast_emissions(fact)
    report = backtest(out).first()
    known = fact.groupBy("country_code", F.col("reference_year").alias("origin_year")).agg(F.max("co2_mt").alias("last"))
    repeated = out.join(known, ["country_code", "origin_year"]).withColumn("forecast_mt", F.col("last"))
    assert report["outcomes"] > 1000
    assert report["median_error"] < 0.9 * backtest(repeated).first()["median_error"]
    assert 0.75 < report["within_range"] < 0.87
    assert out.where("forecast_mt < 0 OR NOT forecast_mt BETWEEN low_mt AND high_mt").isEmpty()


def test_later_rows_change_nothing(spark):
    years = [("A", y, 100.0 * 1.05 ** (y - 2000)) for y in range(2000, 2016)] + [("B", y, 0.0) for y in range(2000, 2009)]
    changed = [(c, y, v * 7 if y > 2012 else v) for c, y, v in years]
    one, other = (
        forecast_emissions(spark.createDataFrame(rows, "country_code string, reference_year long, co2_mt double"))
        .where("origin_year = 2012").drop("actual_co2_mt").orderBy("reference_year").collect()
        for rows in (years, changed)
    )
    assert one == other and [r["reference_year"] for r in one] == [2013, 2014, 2015]
    assert one[0]["forecast_mt"] == pytest.approx(100 * 1.05**13)
