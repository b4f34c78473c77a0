"""Forecasts of each area's CO2 with a likely range, and a backtest of them.

An area's logarithms are taken to drift by the median of their past yearly
changes, from a level that its last three years agree on; medians keep a single
wrong total from bending either. The spread of the past changes gives the range.
Every forecast is made from an origin and uses no later row, so the forecasts
from three years before an area's latest year can be held against what came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.operators.joins import PANEL_KEY
from carbonfold.operators.windows import with_previous
from carbonfold.plans.panel import Panel
from carbonfold.session import new_workspace
from carbonfold.sinks.writers import publish_version, read_current

AHEAD = 3  # years forecast from each origin
LEAST_YEARS = 10  # fact years an origin needs
LEAST_CO2 = 1e-9  # stands for 0, which has no logarithm
SPREADS = 1.1  # half-width of the range in standard deviations of a yearly change


def forecast_emissions(fact: DataFrame) -> DataFrame:
    """CO2 expected in each of the three years after each area's origins, with the range for 80% of outcomes.

    The origins are the area's latest fact year and, as a backtest, the year three before it. Of several
    values of a year the greatest counts. A group holds one area's calendar years.
    """
    known = fact.groupBy(*PANEL_KEY).agg(F.max("co2_mt").alias("co2"))
    logs = known.withColumn("log", F.ln(F.greatest("co2", F.lit(LEAST_CO2))))
    steps = with_previous(logs, "country_code", ["reference_year"], {"_year": "reference_year", "_log": "log"})
    steps = steps.withColumn("change", (F.col("log") - F.col("_log")) / (F.col("reference_year") - F.col("_year")))

    latest = known.groupBy("country_code").agg(F.max("reference_year").alias("latest"))
    origins = latest.select("country_code", F.explode(F.array("latest", F.col("latest") - AHEAD)).alias("origin_year"))
    past = steps.join(origins, "country_code").where("reference_year <= origin_year")
    fitted = (
        past.groupBy("country_code", "origin_year")
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.percentile("change", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("quartiles"),
            F.sort_array(F.collect_list(F.struct("reference_year", "log")), asc=False).alias("points"),
        )
        .where(F.col("years") >= LEAST_YEARS)
    )
    drift = F.col("quartiles")[1]
    last = F.col("points")[0]["reference_year"]
    levels = F.transform(F.slice("points", 1, 3), lambda p: p["log"] + F.col("drift") * (F.col("last") - p["reference_year"]))
    level = F.array_sort(levels)[1]
    spread = (F.col("quartiles")[2] - F.col("quartiles")[0]) / 1.349  # of a normal distribution
    ahead = fitted.withColumns({"drift": drift, "last": last}).select(
        "country_code",
        "origin_year",
        "drift",
        "last",
        level.alias("level"),
        spread.alias("spread"),
        F.explode(F.sequence(F.col("origin_year") + 1, F.col("origin_year") + AHEAD)).alias("reference_year"),
    )
    years = F.col("reference_year") - F.col("last")
    middle = F.col("level") + F.col("drift") * years
    width = SPREADS * F.col("spread") * F.sqrt(years)
    return ahead.join(known, PANEL_KEY, "left").select(
        "country_code",
        "origin_year",
        "reference_year",
        F.exp(middle).alias("forecast_mt"),
        F.exp(middle - width).alias("low_mt"),
        F.exp(middle + width).alias("high_mt"),
        F.col("co2").alias("actual_co2_mt"),
    )


def backtest(forecasts: DataFrame) -> DataFrame:
    """One row: forecasts with a positive outcome, their median relative error, and the share within their range."""
    actual = F.col("actual_co2_mt")
    return forecasts.where(actual > 0).agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.percentile_approx(F.abs(F.col("forecast_mt") - actual) / actual, 0.5).alias("median_error"),
        F.avg(actual.between(F.col("low_mt"), F.col("high_mt")).cast("int")).alias("within_range"),
    )


def forecast_emissions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the forecasts and the report of their backtest; the forecasts read back."""
    root = new_workspace(spark, "forecasts")
    publish_version(spark, forecast_emissions(Panel.from_tables(spark, base_dir).fct_emissions), f"{root}/forecasts")
    forecasts = read_current(spark, f"{root}/forecasts")
    publish_version(spark, backtest(forecasts), f"{root}/backtest")
    return forecasts
