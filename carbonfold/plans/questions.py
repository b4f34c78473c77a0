"""Business questions over the marts: leaders per year, per-area histories and relations.

Per-year top-k reports filter a ``rank()`` window at k, which Spark plans with
a group limit before the shuffle, so each task forwards only about k rows per
year. Per-area summaries are single grouped aggregates (``min_by``/``max_by``
instead of self-joins). Row-to-row comparisons use windows partitioned by
area code, bounded by the years of one area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonfold.functions import (
    energy_profile,
    pair_count,
    pearson_correlation,
    regression_intercept,
    regression_slope,
    safe_divide,
)
from carbonfold.operators.filters import reported_emissions
from carbonfold.operators.joins import PANEL_KEY
from carbonfold.operators.ranking import approx_rank_desc, top_k_per_group
from carbonfold.operators.windows import latest_per_key, longest_run, with_previous
from carbonfold.plans.panel import Panel

DEFAULT_K = 10


def _per_capita_t() -> F.Column:
    return F.col("co2_mt") * F.lit(1e6) / F.col("population")


def top_emitters(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k CO2 emitters per year, with the change since each area's first fact year."""
    rows = reported_emissions(fact)
    first = rows.groupBy("country_code").agg(
        F.min("reference_year").alias("first_year"),
        F.min_by("co2_mt", "reference_year").alias("first_co2_mt"),
    )
    top = top_k_per_group(rows, "reference_year", "co2_mt", k, "co2_rank")
    change = F.col("co2_mt") - F.col("first_co2_mt")
    return top.join(first, "country_code").select(
        "reference_year",
        "co2_rank",
        "country_code",
        "country_name",
        "co2_mt",
        "first_year",
        "first_co2_mt",
        change.alias("change_since_first_mt"),
        F.try_divide(change, F.col("first_co2_mt")).alias("change_since_first_ratio"),
    )


def _compared_with_earlier() -> F.Column:
    """1 for a trend row compared with an earlier year (or with nothing), 0 for a later copy."""
    prev = F.col("_previous_year")
    return F.when(prev.isNull() | (prev < F.col("reference_year")), F.lit(1)).otherwise(F.lit(0))


def trend_summary(trend: DataFrame) -> DataFrame:
    """Per area: rising, falling and flat years, and the latest year's change."""
    change = F.col("co2_yoy_change_mt")
    pick = F.struct(F.col("reference_year"), _compared_with_earlier())
    return trend.groupBy("country_code").agg(
        F.max_by("country_name", pick).alias("country_name"),
        F.count(F.when(change > 0, F.lit(1))).alias("rising_years"),
        F.count(F.when(change < 0, F.lit(1))).alias("falling_years"),
        F.count(F.when(change == 0, F.lit(1))).alias("flat_years"),
        F.max("reference_year").alias("latest_year"),
        F.max_by("co2_yoy_change_mt", pick).alias("latest_change_mt"),
        F.max_by("co2_yoy_change_pct", pick).alias("latest_change_pct"),
    )


def fossil_dependency(ranking: DataFrame) -> DataFrame:
    """Each area's latest fossil share, its rank that year and its energy profile.

    Of several rows of that year, the one with the greatest fossil share, then CO2, then name.
    """
    latest = latest_per_key(
        ranking.select(
            "country_code", "reference_year", "fossil_share", "co2_mt", "country_name",
            "fossil_rank", "energy_profile",
        ),
        "country_code",
        "reference_year",
    )
    return latest.select(
        "country_code",
        "country_name",
        F.col("reference_year").alias("latest_year"),
        "fossil_share",
        "fossil_rank",
        "energy_profile",
        "co2_mt",
    )


def top_per_capita(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k emitters per person each year, in tonnes per person."""
    per_capita = safe_divide("co2_mt", "population")
    top = top_k_per_group(reported_emissions(fact), "reference_year", per_capita, k, "co2_per_capita_rank")
    return top.select(
        "reference_year",
        "co2_per_capita_rank",
        "country_code",
        "country_name",
        "co2_mt",
        "population",
        _per_capita_t().alias("co2_per_capita_t"),
    )


def trade_balance(stg_e: DataFrame) -> DataFrame:
    """Consumption minus production where consumption is reported, labelled by direction."""
    gap = F.col("consumption_co2_mt") - F.coalesce(F.col("co2_mt"), F.lit(0.0))
    rows = stg_e.where(F.col("consumption_co2_mt").isNotNull()).select(
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        "consumption_co2_mt",
        gap.alias("trade_gap_mt"),
    )
    g = F.col("trade_gap_mt")
    return rows.withColumn(
        "trade_position",
        F.when(g > 0, F.lit("net_importer")).when(g < 0, F.lit("net_exporter")).otherwise(F.lit("balanced")),
    )


def top_renewables(profile: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k areas per year by reported renewable energy share."""
    reported = profile.where(F.col("renewable_energy_pct").isNotNull())
    top = top_k_per_group(reported, "reference_year", "renewable_energy_pct", k, "renewable_rank")
    return top.select(
        "reference_year", "renewable_rank", "country_code", "country_name", "renewable_energy_pct",
        "energy_profile",
    )


def access_vs_emissions(profile: DataFrame, by_source: DataFrame) -> DataFrame:
    """Per year: Pearson correlation of electricity access and CO2 over matched rows."""
    pairs = (
        profile.select(*PANEL_KEY, "electricity_access_pct")
        .join(by_source.select(*PANEL_KEY, "co2_mt"), PANEL_KEY)
        .where(F.col("electricity_access_pct").isNotNull() & F.col("co2_mt").isNotNull())
    )
    return pairs.groupBy("reference_year").agg(
        pair_count("electricity_access_pct", "co2_mt").alias("pair_count"),
        pearson_correlation("electricity_access_pct", "co2_mt").alias("correlation"),
    )


def urbanization_vs_energy(profile: DataFrame) -> DataFrame:
    """Per year: correlation and least-squares line of energy use on urban share."""
    x, y = "urban_population_pct", "energy_use_per_capita_kgoe"
    pairs = profile.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.groupBy("reference_year").agg(
        pair_count(x, y).alias("pair_count"),
        pearson_correlation(x, y).alias("correlation"),
        regression_slope(x, y).alias("slope"),
        regression_intercept(x, y).alias("intercept"),
    )


def change_since_1990(fact: DataFrame) -> DataFrame:
    """Per area: CO2 in its first and latest fact years and the change between them."""
    per = fact.groupBy("country_code").agg(
        F.min("reference_year").alias("first_year"),
        F.min_by("co2_mt", "reference_year").alias("first_co2_mt"),
        F.max("reference_year").alias("latest_year"),
        F.max_by("co2_mt", "reference_year").alias("latest_co2_mt"),
    )
    change = F.col("latest_co2_mt") - F.col("first_co2_mt")
    return per.select(
        "country_code",
        "first_year",
        "first_co2_mt",
        "latest_year",
        "latest_co2_mt",
        change.alias("change_mt"),
        F.try_divide(change, F.col("first_co2_mt")).alias("change_ratio"),
    )


def top_fossil_dependent(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k areas per year by fossil share of CO2, leaving out unknown shares."""
    known = reported_emissions(fact).where(F.col("fossil_share").isNotNull())
    return top_k_per_group(known, "reference_year", "fossil_share", k, "fossil_rank").select(
        "reference_year", "fossil_rank", "country_code", "country_name", "fossil_share", "energy_profile"
    )


def biggest_yoy_increases(trend: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k year-over-year CO2 increases per year."""
    changed = trend.where(F.col("co2_yoy_change_mt").isNotNull())
    top = top_k_per_group(changed, "reference_year", "co2_yoy_change_mt", k, "increase_rank")
    return top.select(
        "reference_year", "increase_rank", "country_code", "country_name", "co2_mt",
        "co2_yoy_change_mt", "co2_yoy_change_pct",
    )


def rank_movers(ranking: DataFrame) -> DataFrame:
    """How each area's CO2 rank moved since its previous ranked year."""
    keys = ranking.select("country_code", "reference_year", "co2_rank").distinct()
    prev = with_previous(
        keys,
        "country_code",
        ["reference_year", "co2_rank"],
        {"previous_year": "reference_year", "previous_rank": "co2_rank"},
    )
    return prev.where(F.col("previous_year").isNotNull()).select(
        "country_code",
        "reference_year",
        "co2_rank",
        "previous_year",
        "previous_rank",
        (F.col("previous_rank") - F.col("co2_rank")).alias("rank_change"),
    )


def profile_transitions(profile: DataFrame) -> DataFrame:
    """Years in which an area's energy profile band differs from its previous profile year."""
    keys = profile.select("country_code", "reference_year", "energy_profile").distinct()
    prev = with_previous(
        keys,
        "country_code",
        ["reference_year", "energy_profile"],
        {"previous_year": "reference_year", "from_profile": "energy_profile"},
    )
    return prev.where(
        F.col("previous_year").isNotNull() & (F.col("from_profile") != F.col("energy_profile"))
    ).select(
        "country_code",
        "reference_year",
        "previous_year",
        "from_profile",
        F.col("energy_profile").alias("to_profile"),
    )


def profile_counts_by_year(profile: DataFrame) -> DataFrame:
    """Number of distinct areas in each energy profile band per year."""
    return (
        profile.select("reference_year", "energy_profile", "country_code")
        .distinct()
        .groupBy("reference_year", "energy_profile")
        .agg(F.count(F.lit(1)).alias("areas"))
    )


def peak_emissions(fact: DataFrame) -> DataFrame:
    """Each area's peak CO2 year and how far its latest emissions sit below the peak."""
    per = fact.groupBy("country_code").agg(
        F.max("co2_mt").alias("peak_co2_mt"),
        F.max_by("reference_year", F.struct(F.col("co2_mt"), -F.col("reference_year"))).alias("peak_year"),
        F.max("reference_year").alias("latest_year"),
        F.max_by("co2_mt", "reference_year").alias("latest_co2_mt"),
    )
    return per.select(
        "country_code",
        "peak_year",
        "peak_co2_mt",
        "latest_year",
        "latest_co2_mt",
        F.try_divide(F.col("peak_co2_mt") - F.col("latest_co2_mt"), F.col("peak_co2_mt")).alias(
            "below_peak_ratio"
        ),
    )


def decline_streaks(fact: DataFrame) -> DataFrame:
    """Each area's longest run of consecutive fact years with falling CO2."""
    points = fact.select("country_code", "reference_year", "co2_mt").distinct()
    prev = with_previous(points, "country_code", ["reference_year", "co2_mt"], {"_prev_co2": "co2_mt"})
    flagged = prev.withColumn(
        "_falls", F.coalesce(F.col("co2_mt") < F.col("_prev_co2"), F.lit(False))
    )
    runs = longest_run(
        flagged, "country_code", ["reference_year", "co2_mt"], "_falls", "longest_decline", "decline_end_year"
    )
    years = points.groupBy("country_code").agg(F.count_distinct("reference_year").alias("fact_years"))
    return years.join(runs, "country_code").select(
        "country_code", "fact_years", "longest_decline", "decline_end_year"
    )


def decoupling(fact: DataFrame) -> DataFrame:
    """Per area: how often GDP per person rose while CO2 fell from one fact year to the next."""
    points = fact.select("country_code", "reference_year", "co2_mt", "gdp_per_capita_usd").distinct()
    prev = with_previous(
        points,
        "country_code",
        ["reference_year", "co2_mt", "gdp_per_capita_usd"],
        {"_prev_co2": "co2_mt", "_prev_gdp": "gdp_per_capita_usd", "_prev_year": "reference_year"},
    )
    comparable = (
        F.col("_prev_year").isNotNull()
        & F.col("gdp_per_capita_usd").isNotNull()
        & F.col("_prev_gdp").isNotNull()
    )
    decoupled = comparable & (F.col("gdp_per_capita_usd") > F.col("_prev_gdp")) & (
        F.col("co2_mt") < F.col("_prev_co2")
    )
    per = prev.groupBy("country_code").agg(
        F.count(F.when(comparable, F.lit(1))).alias("comparable_years"),
        F.count(F.when(decoupled, F.lit(1))).alias("decoupled_years"),
    )
    return per.withColumn(
        "decoupled_share", F.try_divide(F.col("decoupled_years"), F.col("comparable_years")).cast("double")
    )


def trade_gap_leaders(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k net importers of embodied CO2 per year."""
    top = top_k_per_group(fact, "reference_year", "emissions_trade_gap_mt", k, "gap_rank")
    return top.select(
        "reference_year", "gap_rank", "country_code", "country_name", "co2_mt", "emissions_trade_gap_mt"
    )


def country_report(dim: DataFrame, ranking: DataFrame, trend: DataFrame) -> DataFrame:
    """One row per area: its dimension entry, latest ranked emissions and that year's change."""
    latest = latest_per_key(
        ranking.select("country_code", "reference_year", "co2_mt", "co2_rank"), "country_code", "reference_year"
    ).withColumnRenamed("reference_year", "latest_co2_year")
    compared = trend.where(_compared_with_earlier() == 1).select(
        "country_code",
        F.col("reference_year").alias("latest_co2_year"),
        "co2_yoy_change_mt",
    )
    with_change = latest.join(compared, ["country_code", "latest_co2_year"], "left")
    return (
        dim.select("country_key", "country_name", "profile_year", "energy_profile")
        .join(with_change, F.col("country_key") == F.col("country_code"), "left")
        .select(
            "country_key", "country_name", "profile_year", "energy_profile", "latest_co2_year", "co2_mt",
            "co2_rank", "co2_yoy_change_mt",
        )
    )


def renewables_progress(stg_i: DataFrame) -> DataFrame:
    """Per area: renewable share in its first and latest reported years and the change."""
    reported = stg_i.where(F.col("renewable_energy_pct").isNotNull())
    per = reported.groupBy("country_code").agg(
        F.min("reference_year").alias("first_year"),
        F.min_by("renewable_energy_pct", "reference_year").alias("first_pct"),
        F.max("reference_year").alias("latest_year"),
        F.max_by("renewable_energy_pct", "reference_year").alias("latest_pct"),
    )
    return per.withColumn("change_points", F.col("latest_pct") - F.col("first_pct"))


def emissions_trend_fit(fact: DataFrame) -> DataFrame:
    """Per area: least-squares slope of CO2 over its fact years, and the line's value at 2000."""
    points = fact.select(
        "country_code", F.col("reference_year").cast("double").alias("_year"), "co2_mt"
    ).distinct()
    per = points.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("points"),
        regression_slope("_year", "co2_mt").alias("_slope"),
        regression_intercept("_year", "co2_mt", at=2000.0).alias("_at_2000"),
    )
    enough = F.col("points") >= 2
    return per.select(
        "country_code",
        "points",
        F.when(enough, F.col("_slope")).alias("slope_mt_per_year"),
        F.when(enough, F.col("_at_2000")).alias("intercept_mt_at_2000"),
    )


def approx_per_capita_rank(fact: DataFrame) -> DataFrame:
    """Estimated rank by CO2 per person within each year, from mergeable quantile sketches."""
    rows = fact.select("emission_id", "reference_year", _per_capita_t().alias("co2_per_capita_t"))
    return approx_rank_desc(rows, "reference_year", "co2_per_capita_t", "approx_rank")


def approx_co2_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of CO2 per person across areas, per year."""
    v = _per_capita_t()
    per = fact.groupBy("reference_year").agg(
        F.count(v).alias("n"), F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_q")
    )
    return per.select("reference_year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def cumulative_emissions(stg_e: DataFrame) -> DataFrame:
    """Each nation's CO2 added up since the first staged year, and its share of all nations' sum.

    Only three-character codes count, as sub-national areas would count CO2 twice. Of
    repeated lines the greatest total counts. A missing year adds nothing.
    """
    nations = (
        stg_e.where(F.col("co2_mt").isNotNull() & (F.length("country_code") == 3))
        .groupBy("country_code", "reference_year")
        .agg(F.max("co2_mt").alias("co2_mt"))
    )
    # One row a year, so the running sum over all years is a small task.
    years = nations.groupBy("reference_year").agg(F.sum("co2_mt").alias("_world"))
    world = years.select(
        "reference_year",
        F.sum("_world").over(Window.partitionBy(F.lit(1)).orderBy("reference_year")).alias("world_cumulative_co2_mt"),
    )
    own = F.sum("co2_mt").over(Window.partitionBy("country_code").orderBy("reference_year"))
    summed = nations.withColumn("cumulative_co2_mt", own).join(world, "reference_year")
    return summed.select(
        "country_code",
        "reference_year",
        "co2_mt",
        "cumulative_co2_mt",
        "world_cumulative_co2_mt",
        F.try_divide("cumulative_co2_mt", "world_cumulative_co2_mt").alias("cumulative_share"),
    )


def emissions_concentration(fact: DataFrame) -> DataFrame:
    """Per year, how unevenly CO2 is spread over people: Gini coefficient and the top tenth's share.

    Everyone in a nation emits its average. Nations are lined up by it; the Gini
    coefficient comes from the areas under the curve of people against CO2, and a
    nation at the edge of the highest-emitting tenth counts in part. Both are NULL in a
    year without CO2.
    """
    rows = (
        fact.where(F.length("country_code") == 3)
        .select("country_code", "reference_year", "population", "co2_mt")
        .distinct()
    )
    year = Window.partitionBy("reference_year")
    line = year.orderBy(F.col("co2_mt") / F.col("population"), "country_code", "population", "co2_mt")
    shares = rows.select(
        "reference_year",
        (F.col("population") / F.sum("population").over(year)).alias("p"),
        F.try_divide("co2_mt", F.sum("co2_mt").over(year)).alias("c"),
        F.sum("population").over(line).alias("_below"),
        F.sum("population").over(year).alias("_people"),
        F.try_divide(F.sum("co2_mt").over(line), F.sum("co2_mt").over(year)).alias("curve"),
    )
    above = 1 - F.col("_below") / F.col("_people")
    inside = F.least(F.greatest((F.lit(0.1) - above) / F.col("p"), F.lit(0.0)), F.lit(1.0))
    return shares.groupBy("reference_year").agg(
        F.count("*").alias("areas"),
        (1 - F.sum(F.col("p") * (2 * F.col("curve") - F.col("c")))).alias("gini"),
        F.sum(F.col("c") * inside).alias("top_tenth_share"),
    )


def subnational_rollup(stg_e: DataFrame) -> DataFrame:
    """Per nation and year: its sub-national areas' CO2 summed and set against the nation's row.

    Sub-national codes are ``CCC.n.m_1`` under nation ``CCC``. An area counts once
    a year, with its greatest total if lines repeat. One nation can
    hold a large share of all lines; the sums are map-side combined
    aggregates, and the join is between the two aggregates.
    """
    code = F.col("country_code")
    sub = (
        stg_e.where(code.contains("."))
        .groupBy("country_code", "reference_year")
        .agg(F.max("co2_mt").alias("co2_mt"))
        .withColumn("nation_code", F.substring_index(code, ".", 1))
        .groupBy("nation_code", "reference_year")
        .agg(
            F.count("country_code").alias("areas"),
            F.count("co2_mt").alias("reporting_areas"),
            F.sum("co2_mt").alias("subnational_co2_mt"),
        )
    )
    nation = (
        stg_e.where(~code.contains("."))
        .groupBy(F.col("country_code").alias("nation_code"), "reference_year")
        .agg(F.max("co2_mt").alias("national_co2_mt"))
    )
    return sub.join(nation, ["nation_code", "reference_year"], "left").select(
        "nation_code",
        "reference_year",
        "areas",
        "reporting_areas",
        "subnational_co2_mt",
        "national_co2_mt",
        F.try_divide(F.col("subnational_co2_mt"), F.col("national_co2_mt")).alias("coverage_ratio"),
    )


# Job entry points: (session, folder of input tables) -> report.


def emission_drivers(fact: DataFrame) -> DataFrame:
    """Each area's CO2 change since its previous fact year, split into what drove it.

    The change is the sum of three effects: more people, more GDP per person, and
    more CO2 per unit of GDP, each the log ratio of the two years weighted by the
    logarithmic mean of both totals. Years without a positive CO2 total and GDP
    take no part, nor do years with contradicting rows.
    """
    values = F.struct("population", "gdp_usd", "co2_mt")
    keys = (
        fact.where("co2_mt > 0 AND gdp_usd > 0")
        .groupBy(*PANEL_KEY)
        .agg(F.min(values).alias("now"), F.max(values).alias("other"))
        .where("now = other")
        .select(*PANEL_KEY, "now")
    )
    both = with_previous(
        keys, "country_code", ["reference_year"], {"before": "now", "previous_year": "reference_year"}
    ).where("before IS NOT NULL")
    c0, c1 = F.col("before.co2_mt"), F.col("now.co2_mt")
    mean = F.coalesce(F.try_divide(c1 - c0, F.ln(c1) - F.ln(c0)), c0)

    def effect(measure):
        return mean * (F.ln(measure("now")) - F.ln(measure("before")))

    return both.select(
        *PANEL_KEY,
        "previous_year",
        (c1 - c0).alias("change_mt"),
        effect(lambda at: F.col(f"{at}.population")).alias("population_effect_mt"),
        effect(lambda at: F.col(f"{at}.gdp_usd") / F.col(f"{at}.population")).alias("affluence_effect_mt"),
        effect(lambda at: F.col(f"{at}.co2_mt") / F.col(f"{at}.gdp_usd")).alias("intensity_effect_mt"),
    )


def carried_energy_profile(profile: DataFrame, stg_i: DataFrame) -> DataFrame:
    """Energy profile by the latest renewable share known in each year.

    The published profile takes a missing share for 0 and so calls the area
    fossil-dependent; here the last reported share is carried forward instead.
    """
    wanted = profile.groupBy(*PANEL_KEY).agg(F.max("energy_profile").alias("published_profile"))
    known = stg_i.where("renewable_energy_pct IS NOT NULL").select(
        *PANEL_KEY, F.struct("renewable_energy_pct", F.col("reference_year").alias("source_year")).alias("known")
    )
    years = wanted.unionByName(known, allowMissingColumns=True).groupBy(*PANEL_KEY).agg(
        F.max("published_profile").alias("published_profile"), F.max("known").alias("known")
    )
    so_far = Window.partitionBy("country_code").orderBy("reference_year")
    carried = years.withColumn("known", F.last("known", ignorenulls=True).over(so_far))
    return carried.where("published_profile IS NOT NULL").select(
        *PANEL_KEY,
        "known.renewable_energy_pct",
        "known.source_year",
        F.when(F.col("known").isNotNull(), energy_profile("known.renewable_energy_pct")).alias("energy_profile"),
        "published_profile",
    )


def top_emitters_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_emitters(Panel.from_tables(spark, base_dir).fct_emissions)


def trend_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_summary(Panel.from_tables(spark, base_dir).trend_rows)


def fossil_dependency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return fossil_dependency(Panel.from_tables(spark, base_dir).fct_ranking)


def top_per_capita_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_per_capita(Panel.from_tables(spark, base_dir).fct_emissions)


def trade_balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade_balance(Panel.from_tables(spark, base_dir).stg_emissions)


def top_renewables_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_renewables(Panel.from_tables(spark, base_dir).country_profile)


def access_vs_emissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Panel.from_tables(spark, base_dir)
    return access_vs_emissions(p.country_profile, p.emissions_by_source)


def urbanization_vs_energy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return urbanization_vs_energy(Panel.from_tables(spark, base_dir).country_profile)


def change_since_1990_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_since_1990(Panel.from_tables(spark, base_dir).fct_emissions)


def top_fossil_dependent_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_fossil_dependent(Panel.from_tables(spark, base_dir).fct_emissions)


def biggest_yoy_increases_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return biggest_yoy_increases(Panel.from_tables(spark, base_dir).fct_trend)


def rank_movers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_movers(Panel.from_tables(spark, base_dir).fct_ranking)


def profile_transitions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_transitions(Panel.from_tables(spark, base_dir).country_profile)


def profile_counts_by_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_counts_by_year(Panel.from_tables(spark, base_dir).country_profile)


def peak_emissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_emissions(Panel.from_tables(spark, base_dir).fct_emissions)


def decline_streaks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return decline_streaks(Panel.from_tables(spark, base_dir).fct_emissions)


def decoupling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoupling(Panel.from_tables(spark, base_dir).fct_emissions)


def trade_gap_leaders_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade_gap_leaders(Panel.from_tables(spark, base_dir).fct_emissions)


def country_report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Panel.from_tables(spark, base_dir).materialize_fact()
    return country_report(p.dim_country, p.fct_ranking, p.trend_rows)


def renewables_progress_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return renewables_progress(Panel.from_tables(spark, base_dir).stg_indicators)


def emissions_trend_fit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return emissions_trend_fit(Panel.from_tables(spark, base_dir).fct_emissions)


def subnational_rollup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return subnational_rollup(Panel.from_tables(spark, base_dir).stg_emissions)


def approx_per_capita_rank_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_per_capita_rank(Panel.from_tables(spark, base_dir).fct_emissions)


def approx_co2_quantiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_co2_quantiles(Panel.from_tables(spark, base_dir).fct_emissions)


def cumulative_emissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative_emissions(Panel.from_tables(spark, base_dir).stg_emissions)


def emission_drivers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return emission_drivers(Panel.from_tables(spark, base_dir).fct_emissions)


def carried_energy_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Panel.from_tables(spark, base_dir)
    return carried_energy_profile(p.country_profile, p.stg_indicators)


def emissions_concentration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return emissions_concentration(Panel.from_tables(spark, base_dir).fct_emissions)
