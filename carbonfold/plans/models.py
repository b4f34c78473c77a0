"""The panel's models, as DataFrame functions from raw tables to marts.

    landed lines   -> raw emissions  -> stg_emissions
    raw indicators -> stg_indicators
    stg_emissions                    -> emissions_by_source
    stg_emissions + stg_indicators   -> country_profile -> dim_country
    country_profile + by_source      -> fct_emissions   -> fct_trend, fct_ranking

Every function is lazy: it returns a plan, and the caller's write or action
runs it. Composed, the layers form one logical plan, so filters and column
selections reach the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonfold.functions import (
    are_numbers_or_missing,
    energy_profile,
    fossil_total,
    is_missing_token,
    is_number_text,
    safe_divide,
    strict_double,
    strict_whole_number,
    surrogate_key,
    trade_gap,
)
from carbonfold.operators.filters import (
    drop_missing_code,
    drop_pseudo_codes,
    positive_population,
    reported_emissions,
    year_floor,
)
from carbonfold.operators.joins import enrich_left_join, fact_inner_join
from carbonfold.operators.ranges import previous_over_ranges
from carbonfold.operators.ranking import rank_desc
from carbonfold.operators.windows import latest_per_key
from carbonfold.schemas import (
    EMISSIONS_LOOSE_TEXT,
    EMISSIONS_MEASURES,
    EMISSIONS_TEXT,
    INDICATOR_COLUMNS,
    RAW_INDICATOR_COLUMNS,
    STAGED_EMISSIONS,
)

PROFILE_COLUMNS = (
    "country_code",
    "country_name",
    "reference_year",
    "population",
    "gdp_usd",
    "gdp_per_capita_usd",
    "co2_per_unit_energy",
) + INDICATOR_COLUMNS + ("energy_profile",)

FACT_COLUMNS = (
    "emission_id",
    "country_code",
    "country_name",
    "reference_year",
    "population",
    "gdp_usd",
    "gdp_per_capita_usd",
    "energy_profile",
    "co2_mt",
    "fossil_co2_mt",
    "fossil_share",
    "coal_co2_mt",
    "oil_co2_mt",
    "gas_co2_mt",
    "land_use_change_co2_mt",
    "coal_share",
    "oil_share",
    "gas_share",
    "emissions_trade_gap_mt",
    "updated_at",
)


def typed_lines(landing: DataFrame, keep: Sequence[str] = (), tested: bool = False) -> DataFrame:
    """Type the landed emissions lines, with the columns of ``keep`` as they are.

    Lines without an area code (regional aggregates) are dropped; repeated
    lines stay repeated. Measures become doubles and the year a whole number;
    a typed field that is neither number text nor a missing token raises when
    the plan runs, so a write of this frame fails as a whole. Text columns keep
    their text, with missing tokens as NULL. If the measures are ``tested`` to be
    numbers or missing tokens already, they are only converted.
    """

    def text(c: str):
        return F.when(~is_missing_token(c), F.col(c)).alias(c)

    def measure(c: str):
        return (F.when(~is_missing_token(c), F.col(c).cast("double")) if tested else strict_double(c, c)).alias(c)

    kept = drop_missing_code(landing, "iso_code")
    return kept.select(
        *[text(c) for c in EMISSIONS_TEXT],
        strict_whole_number("year", "year").alias("year"),
        *[measure(c) for c in EMISSIONS_MEASURES],
        *[text(c) for c in EMISSIONS_LOOSE_TEXT],
        *keep,
    )


def refusing_malformed(landing: DataFrame) -> DataFrame:
    """The landed lines with an area code; one with a malformed typed field fails the job.

    Typing alone tells that only for the columns that a job reads.
    """

    def refused(f: Column) -> Column:
        message = F.concat(F.lit("malformed number in field "), f["field"], F.lit(": "), f["value"])
        return is_number_text(f["value"]) | is_missing_token(f["value"]) | F.raise_error(message).cast("boolean")

    fields = ("year",) + EMISSIONS_MEASURES
    named = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])
    whole_year = is_missing_token("year") | strict_whole_number("year", "year").isNotNull()
    plain = are_numbers_or_missing(*fields) & F.coalesce(F.col("year").rlike("^[0-9]*$"), F.lit(True))
    return drop_missing_code(landing, "iso_code").where(plain | (F.forall(named, refused) & whole_year))


def stamped(typed: DataFrame, run_ts: datetime) -> DataFrame:
    """Typed lines with the time of their load."""
    return typed.withColumn("_ingested_at", F.lit(run_ts).cast("timestamp"))


def emissions_rows(landing: DataFrame, run_ts: datetime) -> DataFrame:
    """Raw emissions rows: the typed lines, stamped with the time of their load."""
    return stamped(typed_lines(landing), run_ts)


def stg_emissions(raw_emissions: DataFrame) -> DataFrame:
    """Typed, renamed emissions of real areas from 1990; copies stay."""
    real = year_floor(drop_pseudo_codes(raw_emissions, "iso_code"), "year")
    return real.select(*[F.col(src).alias(dst) for src, dst in STAGED_EMISSIONS])


def lines_to_stage(landing: DataFrame) -> DataFrame:
    """The typed lines that staging keeps, with the columns it reads; any malformed line fails the job."""
    typed = typed_lines(refusing_malformed(landing), tested=True)
    real = year_floor(drop_pseudo_codes(typed, "iso_code"), "year")
    return real.select(*[src for src, _ in STAGED_EMISSIONS if src != "_ingested_at"])


def stg_indicators(raw_indicators: DataFrame) -> DataFrame:
    """One row per code and year: the version with the latest load time.

    This is the raw table's state under the upsert policy; older appended
    versions are ignored. Picked with a ``max_by`` aggregate, which combines
    on the map side.
    """
    coded = raw_indicators.where(F.col("country_code").isNotNull()).select(*RAW_INDICATOR_COLUMNS)
    latest = latest_per_key(coded, ["country_code", "year"], "_ingested_at")
    return latest.select(
        "country_code",
        "country_name",
        F.col("year").alias("reference_year"),
        *INDICATOR_COLUMNS,
        "_ingested_at",
    )


def country_profile(stg_e: DataFrame, stg_i: DataFrame) -> DataFrame:
    """Economy and energy profile per area and year.

    Emissions rows with a positive population, enriched with the indicators of
    the same code and year; the energy profile bands the renewable share.
    """
    emissions = positive_population(stg_e).select(
        "country_code",
        "country_name",
        "reference_year",
        "population",
        "gdp_usd",
        "co2_per_unit_energy",
    )
    indicators = stg_i.select("country_code", "reference_year", *INDICATOR_COLUMNS)
    joined = enrich_left_join(emissions, indicators)
    return joined.select(
        "country_code",
        "country_name",
        "reference_year",
        "population",
        "gdp_usd",
        F.when(F.col("population") > 0, safe_divide("gdp_usd", "population")).alias(
            "gdp_per_capita_usd"
        ),
        "co2_per_unit_energy",
        *INDICATOR_COLUMNS,
        energy_profile("renewable_energy_pct").alias("energy_profile"),
    )


def emissions_by_source(stg_e: DataFrame) -> DataFrame:
    """CO2 per area and year split by source, with shares, fossil total and trade gap."""
    rows = reported_emissions(stg_e)
    fossil = fossil_total("coal_co2_mt", "oil_co2_mt", "gas_co2_mt")
    return rows.select(
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        "coal_co2_mt",
        "oil_co2_mt",
        "gas_co2_mt",
        "land_use_change_co2_mt",
        "other_industry_co2_mt",
        safe_divide("coal_co2_mt", "co2_mt").alias("coal_share"),
        safe_divide("oil_co2_mt", "co2_mt").alias("oil_share"),
        safe_divide("gas_co2_mt", "co2_mt").alias("gas_share"),
        safe_divide("land_use_change_co2_mt", "co2_mt").alias("land_use_share"),
        fossil.alias("fossil_co2_mt"),
        safe_divide(fossil, F.col("co2_mt")).alias("fossil_share"),
        trade_gap("consumption_co2_mt", "co2_mt").alias("emissions_trade_gap_mt"),
    )


def fct_emissions(profile: DataFrame, by_source: DataFrame, run_ts: datetime) -> DataFrame:
    """Central fact: every profile row paired with every source row of its key."""
    p = profile.select(
        "country_code",
        "reference_year",
        "country_name",
        "population",
        "gdp_usd",
        "gdp_per_capita_usd",
        "energy_profile",
    )
    s = by_source.select(
        "country_code",
        "reference_year",
        "co2_mt",
        "fossil_co2_mt",
        "fossil_share",
        "coal_co2_mt",
        "oil_co2_mt",
        "gas_co2_mt",
        "land_use_change_co2_mt",
        "coal_share",
        "oil_share",
        "gas_share",
        "emissions_trade_gap_mt",
    )
    joined = fact_inner_join(p, s)
    return joined.select(
        surrogate_key("country_code", "reference_year").alias("emission_id"),
        *[c for c in FACT_COLUMNS[1:-1]],
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def fact_derived() -> dict[str, Column]:
    """The fact's columns that follow from its others."""
    fossil = fossil_total("coal_co2_mt", "oil_co2_mt", "gas_co2_mt")
    return {
        "emission_id": surrogate_key("country_code", "reference_year"),
        "gdp_per_capita_usd": F.when(F.col("population") > 0, safe_divide("gdp_usd", "population")),
        "fossil_co2_mt": fossil,
        "fossil_share": safe_divide(fossil, "co2_mt"),
        **{f"{fuel}_share": safe_divide(f"{fuel}_co2_mt", "co2_mt") for fuel in ("coal", "oil", "gas")},
    }


def trend_derived() -> dict[str, Column]:
    """The trend's columns that follow from its others."""
    return {"emission_id": surrogate_key("country_code", "reference_year")}


# Largest number of copies of one row that a single task expands.
COPY_CHUNK = 100_000

TREND_COLUMNS = (
    "emission_id",
    "country_code",
    "country_name",
    "reference_year",
    "co2_mt",
    "fossil_share",
    "gdp_per_capita_usd",
    "energy_profile",
    "updated_at",
)


def trend_rows(fact: DataFrame, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Fact rows with the previous row of the same code (by year), plus ``_previous_year``.

    Copies of one key sit next to each other: rows are ordered by year, then
    by their values, so the order and every change are reproducible. The
    window runs over distinct rows only, each with its number of copies
    (counted map-side), so an area whose rows are mostly copies of one key
    never gathers those copies into one task. Each distinct row is then
    expanded back into its copies: the first is compared with the row before
    it, the others with an identical copy. Only a row with more than
    ``copy_chunk`` copies is sent to other tasks for that, in chunks of at most
    that many. The id follows from area and year, so it is computed at the end
    instead of being carried through every step.
    """
    carried = [c for c in TREND_COLUMNS if c != "emission_id"]
    distinct = fact.select(*carried).groupBy(*carried).agg(F.count(F.lit(1)).alias("_copies"))
    order = (
        "reference_year",
        "co2_mt",
        "fossil_share",
        "country_name",
        "gdp_per_capita_usd",
        "energy_profile",
        "updated_at",
    )
    prev = previous_over_ranges(
        distinct,
        "country_code",
        order,
        {"_previous_co2": "co2_mt", "_previous_share": "fossil_share", "_previous_year": "reference_year"},
    )
    last_chunk = ((F.col("_copies") - 1) / F.lit(copy_chunk)).cast("int")
    many = F.col("_copies") > copy_chunk
    dealt = prev.where(many).withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    chunks = prev.where(~many).withColumn("_chunk", F.lit(0)).unionByName(
        dealt.repartition("country_code", "reference_year", "_chunk")
    )
    first = F.col("_chunk") * F.lit(copy_chunk) + 1
    size = F.least(F.lit(copy_chunk), F.col("_copies") - first + 1)
    copies = chunks.withColumn("_copy", F.explode(F.sequence(first, first + size - 1)))
    later = F.col("_copy") > 1
    prev_co2 = F.when(later, F.col("co2_mt")).otherwise(F.col("_previous_co2"))
    prev_share = F.when(later, F.col("fossil_share")).otherwise(F.col("_previous_share"))
    prev_year = F.when(later, F.col("reference_year")).otherwise(F.col("_previous_year"))
    return copies.select(
        surrogate_key("country_code", "reference_year").alias("emission_id"),
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        (F.col("co2_mt") - prev_co2).alias("co2_yoy_change_mt"),
        F.try_divide(F.col("co2_mt") - prev_co2, prev_co2).alias("co2_yoy_change_pct"),
        "fossil_share",
        (F.col("fossil_share") - prev_share).alias("fossil_share_yoy_change"),
        "gdp_per_capita_usd",
        "energy_profile",
        "updated_at",
        prev_year.alias("_previous_year"),
    )


def fct_trend(fact: DataFrame) -> DataFrame:
    """Year-over-year change of CO2 and fossil share, against the previous fact row."""
    return trend_rows(fact).drop("_previous_year")


def fct_ranking(fact: DataFrame, run_ts: datetime) -> DataFrame:
    """Three rankings of areas within each year: CO2 total, CO2 per person, fossil share."""
    rows = reported_emissions(fact).select(
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        "gdp_per_capita_usd",
        "fossil_share",
        "energy_profile",
        "population",
    )
    ranked = rank_desc(
        rows,
        "reference_year",
        [
            ("co2_mt", "co2_rank"),
            (safe_divide("co2_mt", "population"), "co2_per_capita_rank"),
            ("fossil_share", "fossil_rank"),
        ],
    )
    return ranked.select(
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        "gdp_per_capita_usd",
        "fossil_share",
        "energy_profile",
        "co2_rank",
        "co2_per_capita_rank",
        "fossil_rank",
        "population",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def dim_country(profile: DataFrame, run_ts: datetime) -> DataFrame:
    """Each area's most recent profile, even when that year has no CO2 total."""
    latest = latest_per_key(
        profile.select(
            "country_code",
            "reference_year",
            "country_name",
            "population",
            "gdp_usd",
            "gdp_per_capita_usd",
            "energy_profile",
            "co2_per_unit_energy",
        ),
        "country_code",
        "reference_year",
    )
    return latest.select(
        F.col("country_code").alias("country_key"),
        "country_name",
        F.col("reference_year").alias("profile_year"),
        "population",
        "gdp_usd",
        "gdp_per_capita_usd",
        "energy_profile",
        "co2_per_unit_energy",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )
